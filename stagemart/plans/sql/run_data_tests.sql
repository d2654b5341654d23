with a as (select * from @stage_accounts_incremental@ x),
o as (select * from @stage_opportunities_incremental@ y),
p as (select * from staged_page_views z),
m as (select * from revops_mart w),
t as (
    select 'source_account_id_not_null' as test, count(*) filter (where account_id is null) as failures from crm_account
    union all select 'source_account_id_unique', count(*) from (select account_id from crm_account where account_id is not null group by 1 having count(*) > 1)
    union all select 'source_opportunity_id_not_null', count(*) filter (where opportunity_id is null) from crm_opportunity
    union all select 'source_opportunity_id_unique', count(*) from (select opportunity_id from crm_opportunity where opportunity_id is not null group by 1 having count(*) > 1)
    union all select 'accounts_account_id_not_null', count(*) filter (where account_id is null) from a
    union all select 'accounts_account_id_unique', count(*) from (select account_id from a where account_id is not null group by 1 having count(*) > 1)
    union all select 'opportunities_opportunity_id_not_null', count(*) filter (where opportunity_id is null) from o
    union all select 'opportunities_opportunity_id_unique', count(*) from (select opportunity_id from o where opportunity_id is not null group by 1 having count(*) > 1)
    union all select 'opportunities_account_id_relationships', count(*) from o
        where o.account_id is not null and not exists (select 1 from a where a.account_id = o.account_id)
    union all select 'opportunities_stage_name_accepted_values', count(distinct stage_name) from o
        where stage_name is not null and stage_name not in ('PROSPECTING', 'QUALIFICATION', 'NEGOTIATION', 'CLOSED WON', 'CLOSED LOST')
    union all select 'page_views_event_id_not_null', count(*) filter (where event_id is null) from p
    union all select 'page_views_event_id_unique', count(*) from (select event_id from p where event_id is not null group by 1 having count(*) > 1)
    union all select 'pipeline_opportunity_id_not_null', count(*) filter (where opportunity_id is null) from m
    union all select 'pipeline_opportunity_id_unique', count(*) from (select opportunity_id from m where opportunity_id is not null group by 1 having count(*) > 1)
    union all select 'pipeline_stage_bucket_accepted_values', count(distinct pipeline_stage_bucket) from m
        where pipeline_stage_bucket is not null and pipeline_stage_bucket not in ('Early Stage', 'Late Stage', 'Closed')
)
select test, failures::bigint as failures, case when failures = 0 then 'pass' else 'fail' end as status from t
