-- uses: visitors_by_flag
WITH s AS (
  SELECT
    coalesce(sum(uv_ct) FILTER (WHERE is_new = '1'), 0) AS n_uv, coalesce(sum(pv_ct) FILTER (WHERE is_new = '1'), 0) AS n_pv,
    coalesce(sum(sv_ct) FILTER (WHERE is_new = '1'), 0) AS n_sv, coalesce(sum(uj_ct) FILTER (WHERE is_new = '1'), 0) AS n_uj,
    coalesce(sum(dur_sum) FILTER (WHERE is_new = '1'), 0) AS n_dur,
    coalesce(sum(uv_ct) FILTER (WHERE is_new IS DISTINCT FROM '1'), 0) AS o_uv, coalesce(sum(pv_ct) FILTER (WHERE is_new IS DISTINCT FROM '1'), 0) AS o_pv,
    coalesce(sum(sv_ct) FILTER (WHERE is_new IS DISTINCT FROM '1'), 0) AS o_sv, coalesce(sum(uj_ct) FILTER (WHERE is_new IS DISTINCT FROM '1'), 0) AS o_uj,
    coalesce(sum(dur_sum) FILTER (WHERE is_new IS DISTINCT FROM '1'), 0) AS o_dur
  FROM visitors_by_flag
)
SELECT 'uv' AS type, CAST(n_uv AS DECIMAL(38,2)) AS new_value, CAST(o_uv AS DECIMAL(38,2)) AS old_value FROM s
UNION ALL SELECT 'pv', CAST(n_pv AS DECIMAL(38,2)), CAST(o_pv AS DECIMAL(38,2)) FROM s
UNION ALL SELECT 'bounce_rate',
  CASE WHEN n_sv = 0 OR n_uv = 0 THEN 0 ELSE round(CAST(n_uj AS DECIMAL(38,10)) * 100 / n_sv, 2) END,
  CASE WHEN o_sv = 0 OR o_uv = 0 THEN 0 ELSE round(CAST(o_uj AS DECIMAL(38,10)) * 100 / o_sv, 2) END FROM s
UNION ALL SELECT 'secs_per_session',
  CASE WHEN n_sv = 0 OR n_uv = 0 THEN 0 ELSE round(round(CAST(n_dur AS DECIMAL(38,10)) / n_sv, 0) / 1000, 1) END,
  CASE WHEN o_sv = 0 OR o_uv = 0 THEN 0 ELSE round(round(CAST(o_dur AS DECIMAL(38,10)) / o_sv, 0) / 1000, 1) END FROM s
UNION ALL SELECT 'pages_per_session',
  CASE WHEN n_sv = 0 OR n_uv = 0 THEN 0 ELSE round(CAST(n_pv AS DECIMAL(38,10)) / n_sv, 2) END,
  CASE WHEN o_sv = 0 OR o_uv = 0 THEN 0 ELSE round(CAST(o_pv AS DECIMAL(38,10)) / o_sv, 2) END FROM s
