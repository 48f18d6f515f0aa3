-- uses: product_stats
SELECT CAST(row_number() OVER (ORDER BY order_amount DESC, tm_id ASC NULLS LAST, tm_name ASC NULLS LAST) AS INTEGER) AS rank,
  tm_id, tm_name, order_amount
FROM (SELECT tm_id, tm_name, CAST(sum(order_amount) AS DECIMAL(38,2)) AS order_amount FROM product_stats
      WHERE CAST(stt + INTERVAL 8 HOUR AS DATE) = DATE '2024-03-08' GROUP BY tm_id, tm_name)
WHERE order_amount > 0 ORDER BY rank LIMIT 10
