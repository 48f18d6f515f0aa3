-- uses: changes
SELECT binlog_pos, reason, message FROM changes WHERE reason IS NOT NULL
