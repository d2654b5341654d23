select opportunity_id, owner_id, account_name, stage_name, close_date,
       cast(date_diff('day', close_date, date '2026-07-01') as bigint) as days_overdue, weighted_amount
from revops_mart m
where pipeline_stage_bucket <> 'Closed' and close_date < date '2026-07-01'
