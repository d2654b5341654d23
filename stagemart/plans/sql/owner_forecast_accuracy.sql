with runs as (select distinct run_date from opportunity_staged_history),
open_before as (select * from pipeline_history where run_date in (from runs) and pipeline_stage_bucket <> 'Closed'),
won as (select * from revops_mart where stage_name = 'CLOSED WON'),
forecast as (
    select h.run_date, h.owner_id, sum(coalesce(h.weighted_amount, 0)) as forecast_amount, sum(coalesce(w.amount, 0)) as realised_amount
    from open_before h left join won w using (opportunity_id) group by all
), since as (
    select r.run_date, w.owner_id, sum(coalesce(w.amount, 0)) as won_amount from runs r join won w on w.close_date > r.run_date group by all
)
select run_date, owner_id, coalesce(forecast_amount, 0)::decimal(38, 2) as forecast_amount,
    coalesce(realised_amount, 0)::decimal(38, 2) as realised_amount, coalesce(won_amount, 0)::decimal(38, 2) as won_amount,
    coalesce(won_amount, 0)::double / nullif(forecast_amount, 0)::double as attainment
from forecast full join since using (run_date, owner_id)
