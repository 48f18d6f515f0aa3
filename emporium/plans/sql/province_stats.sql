-- uses: order_wide
SELECT make_timestamp(CAST(floor(epoch_ms(create_time) / 10000) * 10000 AS BIGINT) * 1000) AS stt,
  make_timestamp(CAST(floor(epoch_ms(create_time) / 10000) * 10000 + 10000 AS BIGINT) * 1000) AS edt,
  province_id, max(province_name) AS province_name, max(province_area_code) AS area_code,
  max(province_iso_code) AS iso_code, max(province_3166_2_code) AS iso_3166_2,
  CAST(sum(split_total_amount) AS DECIMAL(38,2)) AS order_amount, count(DISTINCT order_id) AS order_count
FROM order_wide GROUP BY 1, 2, 3
