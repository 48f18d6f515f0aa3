-- uses: page_log, display_log, order_wide, payment_wide, changes, product_dimension
WITH m AS (
  SELECT ts AS ms, CAST(item AS BIGINT) AS sku_id, 'click' AS k, NULL::BIGINT AS oid, NULL::DECIMAL(16,2) AS amt, 0 AS num, NULL AS appraise
  FROM page_log WHERE page_id = 'good_detail' AND regexp_full_match(item, '[0-9]+')
  UNION ALL
  SELECT ts, CAST(item AS BIGINT), 'display', NULL, NULL, 0, NULL
  FROM display_log WHERE item_type = 'sku_id' AND regexp_full_match(item, '[0-9]+')
  UNION ALL
  SELECT epoch_ms(create_time), sku_id, 'order', order_id, split_total_amount, sku_num, NULL FROM order_wide
  UNION ALL
  SELECT epoch_ms(payment_create_time), sku_id, 'payment', order_id, split_total_amount, 0, NULL FROM payment_wide
  UNION ALL
  SELECT epoch_ms(try_strptime(json_extract_string(data, '$.create_time'), '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR),
    TRY_CAST(json_extract_string(data, '$.sku_id') AS BIGINT), tbl,
    TRY_CAST(json_extract_string(data, '$.order_id') AS BIGINT),
    TRY_CAST(json_extract_string(data, '$.refund_amount') AS DECIMAL(16,2)), 0,
    json_extract_string(data, '$.appraise')
  FROM changes WHERE reason IS NULL AND op = 'insert'
    AND tbl IN ('favor_info', 'cart_info', 'order_refund_info', 'comment_info')
), w AS (
  SELECT CAST(floor(ms / 10000) * 10000 AS BIGINT) AS s, sku_id,
    count(*) FILTER (WHERE k = 'display') AS display_ct,
    count(*) FILTER (WHERE k = 'click') AS click_ct,
    count(*) FILTER (WHERE k = 'favor_info') AS favor_ct,
    count(*) FILTER (WHERE k = 'cart_info') AS cart_ct,
    coalesce(sum(num) FILTER (WHERE k = 'order'), 0) AS order_sku_num,
    coalesce(sum(amt) FILTER (WHERE k = 'order'), 0) AS order_amount,
    count(DISTINCT oid) FILTER (WHERE k = 'order') AS order_ct,
    coalesce(sum(amt) FILTER (WHERE k = 'payment'), 0) AS payment_amount,
    count(DISTINCT oid) FILTER (WHERE k = 'payment') AS paid_order_ct,
    count(DISTINCT oid) FILTER (WHERE k = 'order_refund_info') AS refund_order_ct,
    coalesce(sum(amt) FILTER (WHERE k = 'order_refund_info'), 0) AS refund_amount,
    count(*) FILTER (WHERE k = 'comment_info') AS comment_ct,
    count(*) FILTER (WHERE k = 'comment_info' AND appraise = '1201') AS good_comment_ct
  FROM m WHERE ms IS NOT NULL GROUP BY 1, 2
)
SELECT make_timestamp(w.s * 1000) AS stt, make_timestamp((w.s + 10000) * 1000) AS edt, w.sku_id,
  pd.sku_name, pd.price AS sku_price, pd.spu_id, pd.spu_name, pd.tm_id, pd.tm_name, pd.category3_id,
  pd.category3_name, w.display_ct, w.click_ct, w.favor_ct, w.cart_ct, w.order_sku_num,
  CAST(w.order_amount AS DECIMAL(38,2)) AS order_amount, w.order_ct,
  CAST(w.payment_amount AS DECIMAL(38,2)) AS payment_amount, w.paid_order_ct, w.refund_order_ct,
  CAST(w.refund_amount AS DECIMAL(38,2)) AS refund_amount, w.comment_ct, w.good_comment_ct
FROM w LEFT JOIN product_dimension pd ON pd.sku_id = w.sku_id
