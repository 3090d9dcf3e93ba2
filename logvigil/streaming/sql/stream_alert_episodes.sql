-- uses: payloads, scored_requests
WITH alerts AS (
    SELECT *, unix_time - lag(unix_time) OVER (PARTITION BY ip ORDER BY unix_time) AS gap
    FROM scored_requests
    WHERE detector = 'binary' AND prediction <> 0 AND ip IS NOT NULL
)
SELECT
    ip,
    min(event_time) AS start_time,
    max(event_time) AS end_time,
    count(*) AS alerts,
    max(probability) AS max_probability
FROM (
    SELECT *, count(*) FILTER (gap > 600) OVER (PARTITION BY ip ORDER BY unix_time) AS episode
    FROM alerts
)
GROUP BY ip, episode
