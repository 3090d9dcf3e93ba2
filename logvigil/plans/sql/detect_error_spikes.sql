-- uses: records
WITH timed AS (
    SELECT *, status IN (301, 302, 403, 404, 500) AND size BETWEEN 0 AND 200 AS is_small_error
    FROM records
    WHERE time IS NOT NULL
)
SELECT
    time_bucket(INTERVAL 10 MINUTE, time) AS window_start,
    count(*) AS requests,
    count(*) FILTER (is_small_error) AS small_errors,
    count(DISTINCT ip) FILTER (is_small_error) AS client_count,
    small_errors / requests AS error_share
FROM timed
GROUP BY window_start
QUALIFY small_errors >= 5
    AND small_errors * sum(requests) OVER () > 5 * requests * sum(small_errors) OVER ()
