-- uses: payloads, requests
SELECT
    ip,
    to_timestamp(floor(unix_time / 10) * 10 - age) AS window_start,
    count(*) AS requests,
    count(*) FILTER (status >= 400) AS errors,
    sum(size)::BIGINT AS bytes_sent
FROM (SELECT *, unnest([0, 10, 20, 30, 40, 50]) AS age FROM requests WHERE ip IS NOT NULL)
GROUP BY ip, window_start
HAVING count(*) >= 20
