-- uses: inspected_lines
SELECT
    CASE
        WHEN NOT is_record THEN 'no_match'
        WHEN time IS NULL THEN 'bad_time'
        ELSE strftime(time, '%Y-%m-%d')
    END AS bucket,
    count(*) AS line_count,
    count(DISTINCT log_file) AS file_count,
    count(DISTINCT ip) AS client_count,
    min(time) AS first_time,
    max(time) AS last_time
FROM inspected_lines
GROUP BY bucket
