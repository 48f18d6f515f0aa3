-- uses: province_stats
SELECT province_id, province_name, CAST(sum(order_amount) AS DECIMAL(38,2)) AS order_amount
FROM province_stats WHERE CAST(stt + INTERVAL 8 HOUR AS DATE) = DATE '2024-03-08'
GROUP BY province_id, province_name
