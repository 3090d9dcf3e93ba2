-- uses: wire_events
SELECT * EXCLUDE (log_file, line_no) FROM wire_events
