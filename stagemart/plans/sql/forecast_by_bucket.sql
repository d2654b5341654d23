select pipeline_stage_bucket, count(*) as opportunities,
       cast(coalesce(sum(amount), 0) as decimal(38, 2)) as amount,
       cast(coalesce(sum(weighted_amount), 0) as decimal(38, 2)) as weighted_amount
from revops_mart m
group by pipeline_stage_bucket
