-- Every distinct log line with its reject reason, kind and event fields; is_new repaired.
WITH lines AS (
  SELECT log_id, any_value(received_at) AS received_at, any_value(line) AS line
  FROM app_log GROUP BY log_id
), checked AS (
  SELECT *,
    CASE
      WHEN NOT coalesce(json_valid(line), false) THEN 'malformed'
      WHEN json_type(line) <> 'OBJECT' THEN 'malformed'
      WHEN coalesce(json_type(line, '$.common'), '') <> 'OBJECT' THEN 'no_common'
      WHEN json_extract_string(line, '$.common.mid') IS NULL THEN 'no_common'
    END AS reason
  FROM lines
), events AS (
  SELECT log_id, received_at, line, reason,
    CASE WHEN reason IS NOT NULL THEN 'reject'
         WHEN coalesce(json_type(line, '$.start'), '') = 'OBJECT'
              AND len(json_keys(line, '$.start')) > 0 THEN 'start'
         ELSE 'page' END AS kind,
    CASE WHEN reason IS NULL THEN json_extract_string(line, '$.common.mid') END AS mid,
    CASE WHEN reason IS NULL THEN json_extract_string(line, '$.common.uid') END AS uid,
    CASE WHEN reason IS NULL THEN json_extract_string(line, '$.common.ar') END AS ar,
    CASE WHEN reason IS NULL THEN json_extract_string(line, '$.common.ch') END AS ch,
    CASE WHEN reason IS NULL THEN json_extract_string(line, '$.common.vc') END AS vc,
    CASE WHEN reason IS NULL THEN json_extract_string(line, '$.common.is_new') END AS raw_is_new,
    CASE WHEN reason IS NULL THEN TRY_CAST(json_extract_string(line, '$.ts') AS BIGINT) END AS ts
  FROM checked
), first_day AS (
  SELECT mid, min(DATE '1970-01-01' + CAST(floor((ts + 28800000) / 86400000) AS INTEGER)) AS d
  FROM events WHERE kind <> 'reject' AND raw_is_new = '1' GROUP BY mid
)
SELECT e.*,
  CASE WHEN e.raw_is_new = '1' AND f.d IS NOT NULL
            AND DATE '1970-01-01' + CAST(floor((e.ts + 28800000) / 86400000) AS INTEGER) <> f.d
       THEN '0' ELSE e.raw_is_new END AS is_new
FROM events e LEFT JOIN first_day f ON e.mid = f.mid
