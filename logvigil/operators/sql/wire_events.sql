-- The log lines that can be published.
wire_events AS (
    SELECT
        line_id, log_file, line_no,
        g.ip AS ip_address, g.time AS date_time, g.method AS request_type, g.target AS request_arg,
        TRY_CAST(g.status AS INTEGER) AS status_code,
        CASE WHEN g.size <> '-' THEN TRY_CAST(g.size AS BIGINT) END AS response_size,
        g.referrer, g.user_agent
    FROM (
        SELECT *, regexp_extract(
            value,
            '^\s*(\S+) - - \[([^\]]+)\] "(\S+) ([^"]+?)" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"',
            ['ip', 'time', 'method', 'target', 'status', 'size', 'referrer', 'user_agent']
        ) AS g
        FROM access_lines
    )
    WHERE g.ip <> ''
)
