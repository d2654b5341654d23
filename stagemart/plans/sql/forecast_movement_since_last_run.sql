with o as (
    select pipeline_stage_bucket, count(*) as c, coalesce(sum(weighted_amount), 0) as w
    from previous_revops_mart x group by 1
), n as (
    select pipeline_stage_bucket, count(*) as c, coalesce(sum(weighted_amount), 0) as w
    from revops_mart y group by 1
)
select coalesce(o.pipeline_stage_bucket, n.pipeline_stage_bucket) as pipeline_stage_bucket,
       coalesce(o.c, 0) as old_opportunities, coalesce(n.c, 0) as new_opportunities,
       cast(coalesce(o.w, 0) as decimal(38, 2)) as old_weighted, cast(coalesce(n.w, 0) as decimal(38, 2)) as new_weighted,
       cast(coalesce(n.w, 0) - coalesce(o.w, 0) as decimal(38, 2)) as change
from o full outer join n on o.pipeline_stage_bucket = n.pipeline_stage_bucket
