select event_id, account_id, event_timestamp, payload, _filename, _loaded_at, count(*) as copies
from page_view_raw
group by all
having count(*) > 1
