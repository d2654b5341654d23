select owner_id, won, lost, won / (won + lost) as win_rate
from (
    select owner_id, count(*) filter (where stage_name = 'CLOSED WON') as won,
           count(*) filter (where stage_name = 'CLOSED LOST') as lost
    from revops_mart m
    where stage_name in ('CLOSED WON', 'CLOSED LOST')
    group by owner_id
)
