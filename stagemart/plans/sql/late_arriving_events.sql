with f as (
    select event_id, account_id, event_timestamp, _loaded_at from @_typed_page_views@ t
    where valid
    qualify row_number() over (partition by event_id order by _loaded_at, event_timestamp desc, account_id desc) = 1
)
select event_id, account_id, event_timestamp, _loaded_at as first_loaded_at,
       (epoch_us(_loaded_at) - epoch_us(event_timestamp)) // 1000000 as lag_seconds
from f
where _loaded_at > event_timestamp + interval 24 hour
