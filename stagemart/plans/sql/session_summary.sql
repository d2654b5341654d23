select session_id, count(*) as views, count(distinct user_id) as users, min(event_timestamp) as first_event,
       max(event_timestamp) as last_event,
       (epoch_us(max(event_timestamp)) - epoch_us(min(event_timestamp))) // 1000000 as span_seconds,
       coalesce(sum(duration_ms), 0)::bigint as duration_ms
from staged_page_views s
where session_id is not null
group by session_id
