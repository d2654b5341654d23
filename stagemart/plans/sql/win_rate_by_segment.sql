select industry, customer_tier, won, lost, won / (won + lost) as win_rate, won_amount
from (
    select industry, customer_tier, count(*) filter (where stage_name = 'CLOSED WON') as won,
           count(*) filter (where stage_name = 'CLOSED LOST') as lost,
           cast(coalesce(sum(amount) filter (where stage_name = 'CLOSED WON'), 0) as decimal(38, 2)) as won_amount
    from revops_mart m
    where stage_name in ('CLOSED WON', 'CLOSED LOST')
    group by industry, customer_tier
)
