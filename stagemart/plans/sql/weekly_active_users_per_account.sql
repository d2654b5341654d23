select account_id, cast(date_trunc('week', event_timestamp) as date) as week_start, count(distinct user_id) as active_users
from staged_page_views s
group by 1, 2
