-- uses: visitor_stats
SELECT CAST(hour(stt + INTERVAL 8 HOUR) AS INTEGER) AS hr, CAST(sum(uv_ct) AS BIGINT) AS uv_ct,
  CAST(sum(pv_ct) AS BIGINT) AS pv_ct, CAST(sum(uj_ct) AS BIGINT) AS uj_ct,
  CAST(coalesce(sum(uv_ct) FILTER (WHERE is_new = '1'), 0) AS BIGINT) AS new_uv
FROM visitor_stats WHERE CAST(stt + INTERVAL 8 HOUR AS DATE) = DATE '2024-03-08' GROUP BY 1
