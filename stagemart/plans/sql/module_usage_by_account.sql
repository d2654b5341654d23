select account_id, module, count(*) as views, coalesce(sum(duration_ms), 0)::bigint as duration_ms,
       count(*) / sum(count(*)) over (partition by account_id) as share
from staged_page_views s
group by account_id, module
