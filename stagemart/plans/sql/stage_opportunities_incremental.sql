with w as (select coalesce(max(_fivetran_synced), timestamp '1900-01-01') as wm from opportunity_staged_prev),
d as (
    select opportunity_id, account_id, owner_id, upper(trim(stage_name, ' ')) as stage_name,
           cast(amount as decimal(18, 2)) as amount, close_date, created_date, last_modified_date, _fivetran_synced
    from crm_opportunity, w where _fivetran_synced > w.wm and not is_deleted
)
select p.opportunity_id, p.account_id, p.owner_id, p.stage_name, p.amount, p.close_date, p.created_date,
       cast(null as timestamp) as last_modified_date, p._fivetran_synced
from opportunity_staged_prev p where not exists (select 1 from d where d.opportunity_id = p.opportunity_id)
union all
select * from d
