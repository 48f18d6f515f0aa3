-- Every distinct change with its first failed check (null when clean) and normalised op.
WITH msgs AS (
  SELECT binlog_pos, any_value(message) AS message FROM db_binlog GROUP BY binlog_pos
), checked AS (
  SELECT *,
    CASE
      WHEN NOT coalesce(json_valid(message), false) THEN 'malformed'
      WHEN json_type(message) <> 'OBJECT' THEN 'malformed'
      WHEN coalesce(json_type(message, '$.table'), 'NULL') = 'NULL' THEN 'no_table'
      WHEN coalesce(json_type(message, '$.data'), '') <> 'OBJECT' THEN 'no_data'
      WHEN len(json_keys(message, '$.data')) = 0 THEN 'no_data'
    END AS reason
  FROM msgs
)
SELECT binlog_pos, message, reason,
  CASE WHEN reason IS NULL THEN json_extract_string(message, '$.table') END AS tbl,
  CASE WHEN reason IS NULL THEN
    CASE WHEN json_extract_string(message, '$.type') = 'bootstrap-insert' THEN 'insert'
         ELSE json_extract_string(message, '$.type') END END AS op,
  CASE WHEN reason IS NULL THEN json_extract(message, '$.data') END AS data
FROM checked
