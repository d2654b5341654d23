with runs as (
    select run_date, row_number() over (order by run_date) as k, lead(run_date) over (order by run_date) as next_run
    from (select run_date from opportunity_staged_history union select date '2026-07-01')
), seen as (
    select run_date, opportunity_id, account_id, owner_id, stage_name, amount, close_date from opportunity_staged_history
    qualify row_number() over (partition by run_date, opportunity_id order by snapshot_id desc) = 1
    union all select date '2026-07-01', opportunity_id, account_id, owner_id, stage_name, amount, close_date from staged_opportunities
), islands as (
    select *, k - row_number() over (
        partition by opportunity_id, account_id, owner_id, stage_name, amount, close_date order by k) as island
    from seen join runs using (run_date)
)
select opportunity_id, min(run_date) as valid_from, nullif(arg_max(coalesce(next_run, date '9999-01-01'), k), date '9999-01-01') as valid_to,
    account_id, owner_id, stage_name, amount, close_date
from islands group by opportunity_id, account_id, owner_id, stage_name, amount, close_date, island
