-- uses: page_log
SELECT log_id, mid, ts, ar, ch, vc, is_new, page_id FROM (
  SELECT *, lead(ts) OVER (PARTITION BY mid ORDER BY ts, log_id) AS next_ts FROM page_log WHERE ts IS NOT NULL
) WHERE is_entry AND (next_ts IS NULL OR next_ts >= ts + 10000)
