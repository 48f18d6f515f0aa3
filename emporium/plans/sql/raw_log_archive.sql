SELECT log_id,
  DATE '1970-01-01' + CAST(floor((epoch_ms(received_at) + 28800000) / 86400000) AS INTEGER) AS ingest_date,
  line
FROM (SELECT log_id, any_value(received_at) AS received_at, any_value(line) AS line FROM app_log GROUP BY log_id)
