-- Every log line, with the training fields if it is a record.
inspected_lines AS (
    SELECT
        line_id, log_file, line_no, value,
        g.ip <> '' AS is_record,
        nullif(g.ip, '') AS ip,
        CASE WHEN regexp_matches(
            g.time, '^\d\d/[A-Za-z]{3}/\d{4}:([01]\d|2[0-3])(:[0-5]\d){2}( |$)'
        ) THEN try_strptime(g.time[:20], '%d/%b/%Y:%H:%M:%S') END AS time,
        g.method, g.path,
        TRY_CAST(g.status AS INTEGER) AS status,
        CASE WHEN g.size <> '-' THEN TRY_CAST(g.size AS BIGINT) END AS size,
        g.referrer, g.user_agent
    FROM (
        SELECT *, regexp_extract(
            value,
            '^(\S+) \S+ \S+ \[([^\]]+)\] "(\S+) ([^"]+?) \S+" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"',
            ['ip', 'time', 'method', 'path', 'status', 'size', 'referrer', 'user_agent']
        ) AS g
        FROM access_lines
    )
)
