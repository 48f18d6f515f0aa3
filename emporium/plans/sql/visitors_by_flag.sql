-- uses: visitor_stats
SELECT is_new, CAST(sum(uv_ct) AS BIGINT) AS uv_ct, CAST(sum(pv_ct) AS BIGINT) AS pv_ct,
  CAST(sum(sv_ct) AS BIGINT) AS sv_ct, CAST(sum(uj_ct) AS BIGINT) AS uj_ct, CAST(sum(dur_sum) AS BIGINT) AS dur_sum
FROM visitor_stats WHERE CAST(stt + INTERVAL 8 HOUR AS DATE) = DATE '2024-03-08' GROUP BY is_new
