-- uses: log_events
SELECT log_id, mid, uid, ar, ch, vc, is_new, json_extract_string(line, '$.start.entry') AS entry, ts,
  make_timestamp(ts * 1000) AS event_time
FROM log_events WHERE kind = 'start'
