with runs as (
    select run_date as from_run, lead(run_date) over (order by run_date) as to_run from (select distinct run_date from pipeline_history)
), valued as (
    select *, pipeline_stage_bucket <> 'Closed' as is_open,
        if(pipeline_stage_bucket <> 'Closed', coalesce(weighted_amount, 0), 0) as v
    from pipeline_history
), pairs as (
    select r.from_run, r.to_run, i.opportunity_id, a.opportunity_id is null as absent_before, b.opportunity_id is null as absent_after,
        a.is_open as open_before, b.is_open as open_after, b.stage_name, coalesce(a.v, 0) as v1, coalesce(b.v, 0) as v2
    from runs r cross join (select distinct opportunity_id from pipeline_history) i
    left join valued a on a.run_date = r.from_run and a.opportunity_id = i.opportunity_id
    left join valued b on b.run_date = r.to_run and b.opportunity_id = i.opportunity_id
    where r.to_run is not null
)
select from_run, to_run,
    case when absent_before then 'new' when absent_after then 'gone'
         when not open_after then lower(replace(stage_name, 'CLOSED ', ''))
         when not open_before then 'reopened' when v2 > v1 then 'raised' when v2 < v1 then 'lowered' else 'unchanged' end as reason,
    count(*) as opportunities, sum(v2 - v1)::decimal(38, 2) as change
from pairs where open_before or open_after
group by all
