-- uses: wire_events
SELECT log_file, line_no::VARCHAR AS message_key, * EXCLUDE (line_id, log_file, line_no)
FROM wire_events
