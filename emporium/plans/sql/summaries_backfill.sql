-- uses: visitor_stats, product_stats, province_stats, keyword_stats_all
WITH rows_ AS (
  SELECT 'visitor_stats' AS summary, CAST(stt + INTERVAL 8 HOUR AS DATE) AS dt, CAST(pv_ct AS DECIMAL(38,2)) AS v FROM visitor_stats
  UNION ALL SELECT 'product_stats', CAST(stt + INTERVAL 8 HOUR AS DATE), order_amount FROM product_stats
  UNION ALL SELECT 'province_stats', CAST(stt + INTERVAL 8 HOUR AS DATE), order_amount FROM province_stats
  UNION ALL SELECT 'keyword_stats', CAST(stt + INTERVAL 8 HOUR AS DATE), CAST(ct AS DECIMAL(38,2)) FROM keyword_stats_all
), grid AS (
  SELECT s.summary, CAST(DATE '2024-03-04' + CAST(d.i AS INTEGER) AS DATE) AS dt
  FROM (VALUES ('visitor_stats'), ('product_stats'), ('province_stats'), ('keyword_stats')) s(summary), range(7) d(i)
)
SELECT g.summary, g.dt, CAST(count(r.v) AS BIGINT) AS row_count, CAST(coalesce(sum(r.v), 0) AS DECIMAL(38,2)) AS amount
FROM grid g LEFT JOIN rows_ r ON r.summary = g.summary AND r.dt = g.dt GROUP BY g.summary, g.dt
