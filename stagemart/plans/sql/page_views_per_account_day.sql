select account_id, cast(event_timestamp as date) as day, count(*) as views, count(distinct user_id) as users,
       count(distinct session_id) as sessions, coalesce(sum(duration_ms), 0)::bigint as duration_ms
from staged_page_views s
group by 1, 2
