-- uses: changes
SELECT binlog_pos,
  TRY_CAST(json_extract_string(data, '$.id') AS BIGINT) AS id,
  TRY_CAST(json_extract_string(data, '$.order_id') AS BIGINT) AS order_id,
  TRY_CAST(json_extract_string(data, '$.user_id') AS BIGINT) AS user_id,
  json_extract_string(data, '$.payment_type') AS payment_type,
  json_extract_string(data, '$.subject') AS subject,
  TRY_CAST(json_extract_string(data, '$.total_amount') AS DECIMAL(16,2)) AS total_amount,
  try_strptime(json_extract_string(data, '$.create_time'), '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR AS create_time,
  try_strptime(json_extract_string(data, '$.callback_time'), '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR AS callback_time
FROM changes WHERE reason IS NULL AND tbl = 'payment_info' AND op = 'insert'
