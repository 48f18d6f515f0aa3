-- uses: page_log
SELECT mid, visit_date, log_id, ts, ar, ch, vc, is_new FROM (
  SELECT *, DATE '1970-01-01' + CAST(floor((ts + 28800000) / 86400000) AS INTEGER) AS visit_date,
    row_number() OVER (PARTITION BY mid, DATE '1970-01-01' + CAST(floor((ts + 28800000) / 86400000) AS INTEGER)
                       ORDER BY ts, log_id) AS rn
  FROM page_log WHERE is_entry
) WHERE rn = 1
