select a.account_id, a.account_name, a.customer_tier, a.industry, a.created_date
from @stage_accounts_incremental@ a
where not exists (select 1 from @stage_opportunities_incremental@ o where o.account_id = a.account_id)
