-- uses: page_log, unique_visits, bounces
WITH m AS (
  SELECT ts, vc, ch, ar, is_new, 0 AS uv, 1 AS pv, CASE WHEN is_entry THEN 1 ELSE 0 END AS sv, 0 AS uj,
    coalesce(during_time, 0) AS dur FROM page_log WHERE ts IS NOT NULL
  UNION ALL SELECT ts, vc, ch, ar, is_new, 1, 0, 0, 0, 0 FROM unique_visits
  UNION ALL SELECT ts, vc, ch, ar, is_new, 0, 0, 0, 1, 0 FROM bounces
)
SELECT make_timestamp(CAST(floor(ts / 10000) * 10000 AS BIGINT) * 1000) AS stt,
  make_timestamp(CAST(floor(ts / 10000) * 10000 + 10000 AS BIGINT) * 1000) AS edt,
  vc, ch, ar, is_new, CAST(sum(uv) AS BIGINT) AS uv_ct, CAST(sum(pv) AS BIGINT) AS pv_ct,
  CAST(sum(sv) AS BIGINT) AS sv_ct, CAST(sum(uj) AS BIGINT) AS uj_ct, CAST(sum(dur) AS BIGINT) AS dur_sum
FROM m GROUP BY ALL
