select o.opportunity_id, o.account_id, o.owner_id, o.stage_name, o.amount
from @stage_opportunities_incremental@ o
where o.account_id is not null
  and not exists (select 1 from @stage_accounts_incremental@ a where a.account_id = o.account_id)
