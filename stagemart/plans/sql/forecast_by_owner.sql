select owner_id,
       count(*) filter (where pipeline_stage_bucket <> 'Closed') as open_opportunities,
       cast(coalesce(sum(amount) filter (where pipeline_stage_bucket <> 'Closed'), 0) as decimal(38, 2)) as open_amount,
       cast(coalesce(sum(weighted_amount) filter (where pipeline_stage_bucket <> 'Closed'), 0) as decimal(38, 2)) as open_weighted,
       cast(coalesce(sum(amount) filter (where stage_name = 'CLOSED WON'), 0) as decimal(38, 2)) as won_amount,
       cast(coalesce(sum(amount) filter (where stage_name = 'CLOSED LOST'), 0) as decimal(38, 2)) as lost_amount
from revops_mart m
group by owner_id
