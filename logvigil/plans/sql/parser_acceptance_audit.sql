-- uses: inspected_lines, wire_events
SELECT
    log_file,
    count(*) AS line_count,
    count(*) FILTER (is_record AND is_wire) AS both_accept,
    count(*) FILTER (is_record AND NOT is_wire) AS record_only,
    count(*) FILTER (NOT is_record AND is_wire) AS wire_only,
    count(*) FILTER (NOT is_record AND NOT is_wire) AS neither_accepts,
    count(*) FILTER (is_record AND time IS NULL) AS bad_time,
    count(*) FILTER (is_record AND size IS NULL) AS no_size
FROM (SELECT *, line_id IN (SELECT line_id FROM wire_events) AS is_wire FROM inspected_lines)
GROUP BY log_file
