with i as (select * from staged_page_views x),
f as (select * from @stage_page_views_full_refresh@ y)
select coalesce(i.event_id, f.event_id) as event_id,
       case when f.event_id is null then 'incremental_only'
            when i.event_id is null then 'full_only'
            else 'different' end as drift
from i full outer join f on i.event_id = f.event_id
where i.event_id is null or f.event_id is null
   or i.account_id is distinct from f.account_id or i.user_id is distinct from f.user_id
   or i.event_timestamp is distinct from f.event_timestamp or i.page_name is distinct from f.page_name
   or i.session_id is distinct from f.session_id or i.module is distinct from f.module
   or i.browser is distinct from f.browser or i.duration_ms is distinct from f.duration_ms
   or i._source_file is distinct from f._source_file or i._loaded_at is distinct from f._loaded_at
