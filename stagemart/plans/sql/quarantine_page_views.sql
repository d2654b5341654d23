select event_id, account_id, event_timestamp, payload, _filename, _loaded_at,
       case when event_id is null then 'missing_event_id'
            when account_id is null then 'missing_account_id'
            when event_timestamp is null then 'missing_event_timestamp'
            when not payload_ok then 'bad_payload'
            else 'missing_user_id' end as reason
from @_typed_page_views@ t
where not valid
