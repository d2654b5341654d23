select _loaded_at::date as load_date, count(*) as "rows", count(distinct _filename) as delivery_files,
    count(*) filter (_loaded_at > (select max(_loaded_at) from page_view_staged_prev)) as pending_rows
from page_view_raw group by 1
