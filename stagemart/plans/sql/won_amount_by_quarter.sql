select cast(year(close_date) as bigint) as close_year, cast(quarter(close_date) as bigint) as close_quarter,
       count(*) as won_opportunities, cast(coalesce(sum(amount), 0) as decimal(38, 2)) as won_amount
from revops_mart m
where stage_name = 'CLOSED WON' and close_date is not null
group by 1, 2
