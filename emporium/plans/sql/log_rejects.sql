-- uses: log_events
SELECT log_id, received_at, reason, line FROM log_events WHERE kind = 'reject'
