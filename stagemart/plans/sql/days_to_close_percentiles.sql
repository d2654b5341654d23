with v as (
    select pipeline_stage_bucket, days_to_close,
           row_number() over (partition by pipeline_stage_bucket order by days_to_close) as rn,
           count(*) over (partition by pipeline_stage_bucket) as n
    from revops_mart m
    where days_to_close is not null
)
select pipeline_stage_bucket, max(n) as n,
       min(days_to_close) filter (where rn >= (n * 50 + 99) // 100) as p50,
       min(days_to_close) filter (where rn >= (n * 90 + 99) // 100) as p90,
       min(days_to_close) as min_days, max(days_to_close) as max_days
from v
group by pipeline_stage_bucket
