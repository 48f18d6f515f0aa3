-- uses: changes
SELECT binlog_pos,
  TRY_CAST(json_extract_string(data, '$.id') AS BIGINT) AS id,
  TRY_CAST(json_extract_string(data, '$.order_id') AS BIGINT) AS order_id,
  TRY_CAST(json_extract_string(data, '$.sku_id') AS BIGINT) AS sku_id,
  TRY_CAST(json_extract_string(data, '$.sku_num') AS BIGINT) AS sku_num,
  json_extract_string(data, '$.sku_name') AS sku_name,
  TRY_CAST(json_extract_string(data, '$.order_price') AS DECIMAL(16,2)) AS order_price,
  TRY_CAST(json_extract_string(data, '$.split_total_amount') AS DECIMAL(16,2)) AS split_total_amount,
  TRY_CAST(json_extract_string(data, '$.split_activity_amount') AS DECIMAL(16,2)) AS split_activity_amount,
  TRY_CAST(json_extract_string(data, '$.split_coupon_amount') AS DECIMAL(16,2)) AS split_coupon_amount,
  try_strptime(json_extract_string(data, '$.create_time'), '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR AS create_time
FROM changes WHERE reason IS NULL AND tbl = 'order_detail' AND op = 'insert'
