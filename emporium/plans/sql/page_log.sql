-- uses: log_events
SELECT log_id, mid, uid, ar, ch, vc, is_new,
  json_extract_string(line, '$.page.page_id') AS page_id,
  json_extract_string(line, '$.page.last_page_id') AS last_page_id,
  json_extract_string(line, '$.page.item') AS item,
  json_extract_string(line, '$.page.item_type') AS item_type,
  TRY_CAST(json_extract_string(line, '$.page.during_time') AS BIGINT) AS during_time,
  ts, make_timestamp(ts * 1000) AS event_time,
  coalesce(json_extract_string(line, '$.page.last_page_id'), '') = '' AS is_entry
FROM log_events WHERE kind = 'page'
