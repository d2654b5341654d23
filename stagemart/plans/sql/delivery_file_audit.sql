with g as (
    select event_id, account_id, event_timestamp, payload, _filename, _loaded_at, count(*) as c
    from page_view_raw group by all
), t as (
    select g.*, v.valid from g
    join (select distinct event_id, account_id, event_timestamp, payload, _filename, _loaded_at, valid from @_typed_page_views@ x) v
      on g.event_id is not distinct from v.event_id and g.account_id is not distinct from v.account_id
     and g.event_timestamp is not distinct from v.event_timestamp and g.payload is not distinct from v.payload
     and g._filename = v._filename and g._loaded_at = v._loaded_at
)
select _filename, min(_loaded_at) as loaded_at, sum(c)::bigint as rows,
       coalesce(sum(c) filter (where not valid), 0)::bigint as rejected_rows,
       sum(c - 1)::bigint as repeated_rows, count(distinct event_id) as distinct_events
from t group by _filename
