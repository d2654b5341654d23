select event_id, count(*) as n from page_view_raw where event_id is not null group by event_id having count(*) > 1
