with s as (select user_id, event_timestamp from staged_page_views x),
c as (select user_id, cast(date_trunc('week', min(event_timestamp)) as date) as cohort_week from s group by user_id),
a as (select distinct user_id, cast(date_trunc('week', event_timestamp) as date) as week from s),
z as (select cohort_week, count(*) as cohort_size from c group by cohort_week)
select c.cohort_week, (date_diff('day', c.cohort_week, a.week) // 7)::bigint as week_offset, z.cohort_size,
       count(*) as active_users
from a join c using (user_id) join z using (cohort_week)
group by 1, 2, 3
