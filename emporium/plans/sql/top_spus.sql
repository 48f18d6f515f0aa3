-- uses: product_stats
SELECT CAST(row_number() OVER (ORDER BY order_amount DESC, spu_id ASC NULLS LAST, spu_name ASC NULLS LAST) AS INTEGER) AS rank,
  spu_id, spu_name, order_amount, order_ct
FROM (SELECT spu_id, spu_name, CAST(sum(order_amount) AS DECIMAL(38,2)) AS order_amount,
        CAST(sum(order_ct) AS BIGINT) AS order_ct FROM product_stats
      WHERE CAST(stt + INTERVAL 8 HOUR AS DATE) = DATE '2024-03-08' GROUP BY spu_id, spu_name)
WHERE order_amount > 0 ORDER BY rank LIMIT 10
