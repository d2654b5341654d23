select account_id, max(account_name) as account_name, count(*) as opportunities,
       cast(coalesce(sum(weighted_amount) filter (where pipeline_stage_bucket <> 'Closed'), 0) as decimal(38, 2)) as open_weighted,
       cast(coalesce(sum(amount) filter (where stage_name = 'CLOSED WON'), 0) as decimal(38, 2)) as won_amount,
       cast(coalesce(sum(amount) filter (where stage_name = 'CLOSED LOST'), 0) as decimal(38, 2)) as lost_amount,
       max(close_date) as last_close_date
from revops_mart m
where account_id is not null
group by account_id
