-- uses: log_events
SELECT e.log_id, CAST(i + 1 AS INTEGER) AS position, e.mid,
  json_extract_string(e.line, '$.page.page_id') AS page_id, e.ts,
  json_extract_string(e.line, '$.displays[' || i || '].item_type') AS item_type,
  json_extract_string(e.line, '$.displays[' || i || '].item') AS item,
  json_extract_string(e.line, '$.displays[' || i || '].display_type') AS display_type,
  TRY_CAST(json_extract_string(e.line, '$.displays[' || i || '].pos_id') AS INTEGER) AS pos_id
FROM log_events e, range(0, CAST(coalesce(json_array_length(e.line, '$.displays'), 0) AS BIGINT)) r(i)
WHERE e.kind = 'page'
