SELECT sink_table,
  CASE WHEN sink_columns IS NULL OR sink_columns = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(sink_columns, ',') END AS columns,
  CASE WHEN sink_pk IS NULL OR sink_pk = '' THEN 'id' ELSE sink_pk END AS pk
FROM (
  SELECT *, row_number() OVER (PARTITION BY sink_table ORDER BY source_table) AS rn
  FROM routing_rules WHERE sink_type = 'hbase' AND operate_type = 'insert'
) WHERE rn = 1
