-- uses: orders_typed, order_lines_typed, product_dimension
SELECT l.id AS detail_id, l.order_id, l.sku_id, l.order_price, l.sku_num,
  CASE WHEN pd.sku_id IS NOT NULL THEN pd.sku_name ELSE l.sku_name END AS sku_name,
  o.province_id, o.order_status, o.user_id, o.total_amount, o.activity_reduce_amount,
  o.coupon_reduce_amount, o.original_total_amount, o.feight_fee,
  CAST(NULL AS DECIMAL(16,2)) AS split_feight_fee, l.split_activity_amount, l.split_coupon_amount,
  l.split_total_amount, o.expire_time, o.create_time, o.operate_time,
  strftime(o.create_time + INTERVAL 8 HOUR, '%Y-%m-%d') AS create_date,
  strftime(o.create_time + INTERVAL 8 HOUR, '%H') AS create_hour,
  pr.name AS province_name, pr.area_code AS province_area_code, pr.iso_code AS province_iso_code,
  pr.iso_3166_2 AS province_3166_2_code,
  CAST(floor((DATE '2024-03-11' - u.birthday) / 365) AS INTEGER) AS user_age,
  u.gender AS user_gender, pd.spu_id, pd.tm_id, pd.category3_id, pd.spu_name, pd.tm_name, pd.category3_name
FROM order_lines_typed l
JOIN orders_typed o ON l.order_id = o.id
  AND l.create_time BETWEEN o.create_time - INTERVAL 5 MILLISECOND AND o.create_time + INTERVAL 5 MILLISECOND
LEFT JOIN dim_province pr ON pr.id = o.province_id
LEFT JOIN dim_user u ON u.id = o.user_id
LEFT JOIN product_dimension pd ON pd.sku_id = l.sku_id
