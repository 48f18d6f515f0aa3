-- uses: product_stats, province_stats, visitor_stats
WITH p AS (SELECT CAST(stt + INTERVAL 8 HOUR AS DATE) AS dt, sum(order_amount) AS gmv FROM product_stats GROUP BY 1),
r AS (SELECT CAST(stt + INTERVAL 8 HOUR AS DATE) AS dt, sum(order_amount) AS pt FROM province_stats GROUP BY 1),
v AS (SELECT CAST(stt + INTERVAL 8 HOUR AS DATE) AS dt, sum(uv_ct) AS uv, sum(sv_ct) AS sv, sum(pv_ct) AS pv FROM visitor_stats GROUP BY 1),
d AS (SELECT dt FROM p UNION SELECT dt FROM r UNION SELECT dt FROM v)
SELECT d.dt, CAST(coalesce(p.gmv, 0) AS DECIMAL(38,2)) AS gmv, CAST(coalesce(r.pt, 0) AS DECIMAL(38,2)) AS province_total,
  CAST(coalesce(p.gmv, 0) - coalesce(r.pt, 0) AS DECIMAL(38,2)) AS diff,
  CAST(coalesce(v.uv, 0) AS BIGINT) AS uv, CAST(coalesce(v.sv, 0) AS BIGINT) AS sv, CAST(coalesce(v.pv, 0) AS BIGINT) AS pv,
  coalesce(v.uv, 0) <= coalesce(v.sv, 0) AND coalesce(v.sv, 0) <= coalesce(v.pv, 0) AS visitors_ok
FROM d LEFT JOIN p ON p.dt = d.dt LEFT JOIN r ON r.dt = d.dt LEFT JOIN v ON v.dt = d.dt
