select old_stage, new_stage, count(*) as opportunities,
       cast(coalesce(sum(old_amount), 0) as decimal(38, 2)) as old_amount,
       cast(coalesce(sum(new_amount), 0) as decimal(38, 2)) as new_amount
from @stage_changes_since_last_run@ c
where old_stage is distinct from new_stage
group by old_stage, new_stage
