with a as (select * from @stage_accounts_incremental@ x),
v as (
    select account_id, count(*) as views_30d, count(distinct user_id) as users_30d
    from staged_page_views s
    where event_timestamp >= timestamp '2026-06-01' and event_timestamp < timestamp '2026-07-01'
    group by account_id
),
f as (
    select account_id, sum(weighted_amount) as w from revops_mart m
    where pipeline_stage_bucket <> 'Closed' and account_id is not null group by account_id
)
select a.account_id, a.account_name, a.customer_tier, coalesce(v.views_30d, 0) as views_30d,
       coalesce(v.users_30d, 0) as users_30d, cast(coalesce(f.w, 0) as decimal(38, 2)) as open_weighted
from a left join v on v.account_id = a.account_id left join f on f.account_id = a.account_id
