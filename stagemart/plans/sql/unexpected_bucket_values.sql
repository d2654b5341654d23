select pipeline_stage_bucket, count(*) as n
from revops_mart m
where pipeline_stage_bucket is not null and pipeline_stage_bucket not in ('Early Stage', 'Late Stage', 'Closed')
group by pipeline_stage_bucket
