select m.opportunity_id, m.account_id, m.close_date, m.stage_name = 'CLOSED WON' as won,
    count(v.event_id) as views, count(distinct v.user_id) as users, count(distinct v.event_timestamp::date) as active_days
from revops_mart m
left join staged_page_views v
    on v.account_id = m.account_id and v.event_timestamp::date >= m.close_date - 30 and v.event_timestamp::date < m.close_date
where m.stage_name in ('CLOSED WON', 'CLOSED LOST') and m.close_date between '2026-02-01' and '2026-06-30'
group by all
