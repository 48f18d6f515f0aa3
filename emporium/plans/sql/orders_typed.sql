-- uses: changes
SELECT binlog_pos,
  TRY_CAST(json_extract_string(data, '$.id') AS BIGINT) AS id,
  TRY_CAST(json_extract_string(data, '$.province_id') AS BIGINT) AS province_id,
  TRY_CAST(json_extract_string(data, '$.user_id') AS BIGINT) AS user_id,
  json_extract_string(data, '$.order_status') AS order_status,
  TRY_CAST(json_extract_string(data, '$.total_amount') AS DECIMAL(16,2)) AS total_amount,
  TRY_CAST(json_extract_string(data, '$.activity_reduce_amount') AS DECIMAL(16,2)) AS activity_reduce_amount,
  TRY_CAST(json_extract_string(data, '$.coupon_reduce_amount') AS DECIMAL(16,2)) AS coupon_reduce_amount,
  TRY_CAST(json_extract_string(data, '$.original_total_amount') AS DECIMAL(16,2)) AS original_total_amount,
  TRY_CAST(json_extract_string(data, '$.feight_fee') AS DECIMAL(16,2)) AS feight_fee,
  try_strptime(json_extract_string(data, '$.expire_time'), '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR AS expire_time,
  try_strptime(json_extract_string(data, '$.create_time'), '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR AS create_time,
  try_strptime(json_extract_string(data, '$.operate_time'), '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR AS operate_time,
  CAST(try_strptime(json_extract_string(data, '$.create_time'), '%Y-%m-%d %H:%M:%S') AS DATE) AS create_date,
  CAST(hour(try_strptime(json_extract_string(data, '$.create_time'), '%Y-%m-%d %H:%M:%S')) AS INTEGER) AS create_hour
FROM changes WHERE reason IS NULL AND tbl = 'order_info' AND op = 'insert'
