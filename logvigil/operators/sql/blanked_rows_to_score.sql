-- uses: usable_rows
-- Each binary example whole, and with each feature blanked in turn.
to_score AS (
    SELECT
        row_id AS id, variant,
        if(variant = 'status', 0, status) AS status,
        if(variant = 'size', 0, size) AS size,
        if(variant = 'unix_time', 0, unix_time) AS unix_time,
        if(variant = 'ip', NULL, ip) AS ip,
        if(variant = 'method', NULL, method) AS method,
        if(variant = 'path', NULL, path) AS path,
        if(variant = 'referrer', NULL, referrer) AS referrer,
        if(variant = 'user_agent', NULL, user_agent) AS user_agent
    FROM (
        SELECT *, unnest([
            'whole', 'status', 'size', 'unix_time', 'ip', 'method', 'path', 'referrer', 'user_agent'
        ]) AS variant
        FROM usable_rows
        WHERE anomalous IN (0, 1)
    )
)
