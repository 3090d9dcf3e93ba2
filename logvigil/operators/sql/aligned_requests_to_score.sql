-- uses: requests
-- Each request as it is served, and as training would have prepared it.
to_score AS (
    SELECT message_id AS id, 'served' AS variant, * FROM requests
    UNION ALL
    SELECT message_id, 'aligned', * REPLACE (bare_path AS path, epoch(wall_clock) AS unix_time)
    FROM requests
)
