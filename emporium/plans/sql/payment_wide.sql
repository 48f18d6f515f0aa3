-- uses: payments_typed, order_wide
SELECT p.id AS payment_id, p.subject, p.payment_type, p.create_time AS payment_create_time, p.callback_time,
  w.detail_id, w.order_id, w.sku_id, w.order_price, w.sku_num, w.sku_name, w.province_id, w.order_status,
  p.user_id, p.total_amount, w.activity_reduce_amount, w.coupon_reduce_amount, w.original_total_amount,
  w.feight_fee, w.split_feight_fee, w.split_activity_amount, w.split_coupon_amount, w.split_total_amount,
  w.create_time AS order_create_time, w.province_name, w.province_area_code, w.province_iso_code,
  w.province_3166_2_code, w.user_age, w.user_gender, w.spu_id, w.tm_id, w.category3_id, w.spu_name,
  w.tm_name, w.category3_name
FROM payments_typed p
JOIN order_wide w ON w.order_id = p.order_id
  AND w.create_time BETWEEN p.callback_time - INTERVAL 1800 SECOND AND p.callback_time
