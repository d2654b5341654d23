with seen as (select account_id, count(*) as views, max(event_timestamp) as last_event from staged_page_views group by 1)
select account_id, a.account_name, a.industry, a.billing_state, a.customer_tier,
    coalesce(s.views, if(account_id in (select account_id from page_view_staged_prev), 0, null)) as views, s.last_event
from (select account_id from staged_accounts union select account_id from seen union select account_id from page_view_staged_prev)
left join staged_accounts a using (account_id) left join seen s using (account_id)
