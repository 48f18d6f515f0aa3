-- uses: product_stats
SELECT DATE '2024-03-08' AS dt, CAST(coalesce(sum(order_amount), 0) AS DECIMAL(38,2)) AS gmv
FROM product_stats WHERE CAST(stt + INTERVAL 8 HOUR AS DATE) = DATE '2024-03-08'
