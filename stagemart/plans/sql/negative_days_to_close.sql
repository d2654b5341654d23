select opportunity_id, owner_id, stage_name, created_date, close_date, days_to_close
from revops_mart m
where days_to_close < 0
