with w as (select coalesce(max(_fivetran_synced), timestamp '1900-01-01') as wm from opportunity_staged_prev),
d as (
    select opportunity_id, upper(trim(stage_name, ' ')) as stage_name, cast(amount as decimal(18, 2)) as amount
    from crm_opportunity, w where _fivetran_synced > w.wm and not is_deleted
)
select d.opportunity_id, p.stage_name as old_stage, d.stage_name as new_stage, p.amount as old_amount, d.amount as new_amount
from d join opportunity_staged_prev p on p.opportunity_id = d.opportunity_id
where p.stage_name is distinct from d.stage_name or p.amount is distinct from d.amount
