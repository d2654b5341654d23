with i as (select * from @stage_opportunities_incremental@ x),
f as (select * from @stage_opportunities_full_refresh@ y)
select coalesce(i.opportunity_id, f.opportunity_id) as opportunity_id,
       case when f.opportunity_id is null then 'incremental_only'
            when i.opportunity_id is null then 'full_only'
            else 'different' end as drift
from i full outer join f on i.opportunity_id = f.opportunity_id
where i.opportunity_id is null or f.opportunity_id is null
   or i.account_id is distinct from f.account_id or i.owner_id is distinct from f.owner_id
   or i.stage_name is distinct from f.stage_name or i.amount is distinct from f.amount
   or i.close_date is distinct from f.close_date or i.created_date is distinct from f.created_date
   or i._fivetran_synced is distinct from f._fivetran_synced
