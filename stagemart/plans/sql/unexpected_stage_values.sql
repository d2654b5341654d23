select stage_name, count(*) as n
from @stage_opportunities_incremental@ o
where stage_name is not null
  and stage_name not in ('PROSPECTING', 'QUALIFICATION', 'NEGOTIATION', 'CLOSED WON', 'CLOSED LOST')
group by stage_name
