-- uses: records
WITH timed AS (
    SELECT
        date_trunc('minute', time) AS minute_start, ip, path,
        count(*) OVER (PARTITION BY minute_start, path) AS path_requests
    FROM records
    WHERE time IS NOT NULL
)
SELECT
    minute_start,
    count(*) AS requests,
    coalesce(sum(count(*)) OVER (
        ORDER BY minute_start
        RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    ), 0)::BIGINT AS previous_hour,
    count(DISTINCT ip) AS client_count,
    first(path ORDER BY path_requests DESC, path) AS top_path,
    max(path_requests) AS top_path_requests
FROM timed
GROUP BY minute_start
QUALIFY requests >= 30 AND 20 * requests > previous_hour
