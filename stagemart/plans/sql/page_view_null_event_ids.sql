select event_id, account_id, event_timestamp, payload, _filename, _loaded_at
from page_view_raw where event_id is null
