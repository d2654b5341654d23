with d as (
    select account_id, cast(event_timestamp as date) as day, count(*) as views
    from staged_page_views s group by 1, 2
), w as (
    select account_id, day, views,
           coalesce(sum(views) over (partition by account_id order by day
                    range between interval 28 day preceding and interval 1 day preceding), 0) as s1,
           coalesce(sum(views * views) over (partition by account_id order by day
                    range between interval 28 day preceding and interval 1 day preceding), 0) as s2
    from d
)
select account_id, day, views, baseline_mean, baseline_stddev from (
    select account_id, day, views, s1 / 28.0 as baseline_mean,
           sqrt(greatest(s2 / 28.0 - (s1 / 28.0) * (s1 / 28.0), 0.0)) as baseline_stddev
    from w
) where day between date '2026-01-29' and date '2026-06-30' and views >= 10
    and views > baseline_mean + 3 * baseline_stddev
