-- uses: log_events
SELECT log_id, kind, mid, ts, is_new,
  CAST(CASE WHEN kind = 'page' THEN coalesce(json_array_length(line, '$.displays'), 0) ELSE 0 END AS INTEGER) AS display_ct
FROM log_events
