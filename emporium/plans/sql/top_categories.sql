-- uses: product_stats
SELECT CAST(row_number() OVER (ORDER BY order_amount DESC, category3_id ASC NULLS LAST, category3_name ASC NULLS LAST) AS INTEGER) AS rank,
  category3_id, category3_name, order_amount
FROM (SELECT category3_id, category3_name, CAST(sum(order_amount) AS DECIMAL(38,2)) AS order_amount FROM product_stats
      WHERE CAST(stt + INTERVAL 8 HOUR AS DATE) = DATE '2024-03-08' GROUP BY category3_id, category3_name)
WHERE order_amount > 0 ORDER BY rank LIMIT 10
