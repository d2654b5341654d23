-- Raw page views with the payload read as JSON: invalid JSON or a key repeated at the top level or
-- under properties counts as an absent payload.
select
    event_id, account_id, event_timestamp,
    json_extract_string(j, '$.user_id') as user_id,
    json_extract_string(j, '$.page_name') as page_name,
    json_extract_string(j, '$.session_id') as session_id,
    json_extract_string(j, '$.properties.module') as module,
    json_extract_string(j, '$.properties.browser') as browser,
    cast(round(try_cast(json_extract_string(j, '$.properties.duration_ms') as decimal(38, 6))) as bigint) as duration_ms,
    coalesce(json_type(j) = 'OBJECT', false) as payload_ok,
    (event_id is not null and account_id is not null and event_timestamp is not null
        and json_extract_string(j, '$.user_id') is not null) as valid,
    _filename, _loaded_at, payload
from (
    select *,
        case when j0 is not null
              and len(json_keys(j0)) = len(list_distinct(json_keys(j0)))
              and (coalesce(json_type(j0, '$.properties'), '') <> 'OBJECT'
                   or len(json_keys(j0, '$.properties')) = len(list_distinct(json_keys(j0, '$.properties'))))
             then j0 end as j
    from (select *, case when json_valid(payload) then payload::json end as j0 from page_view_raw)
)
