-- uses: changes
WITH rules AS (
  SELECT DISTINCT source_table, operate_type, sink_type, sink_table, sink_columns FROM routing_rules
  WHERE sink_type IN ('kafka', 'hbase')
), matched AS (
  SELECT c.binlog_pos, c.data, r.* FROM changes c
  JOIN rules r ON r.source_table = c.tbl AND r.operate_type = c.op
  WHERE c.reason IS NULL
), keys AS (
  SELECT m.binlog_pos, unnest(json_keys(m.data)) AS k FROM matched m
)
SELECT m.binlog_pos, m.source_table, m.operate_type, m.sink_type, m.sink_table,
  CAST(coalesce((
    SELECT json_group_object(k.k, json_extract(m.data, '$."' || k.k || '"'))
    FROM keys k WHERE k.binlog_pos = m.binlog_pos
      AND (m.sink_columns IS NULL OR m.sink_columns = '' OR list_contains(string_split(m.sink_columns, ','), k.k))
  ), '{}') AS VARCHAR) AS payload
FROM matched m
