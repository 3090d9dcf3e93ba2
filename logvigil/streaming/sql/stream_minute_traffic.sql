-- uses: payloads, scored_requests
SELECT
    to_timestamp(floor(unix_time / 60) * 60) AS minute_start,
    count(*) AS requests,
    count(*) FILTER (status >= 400) AS errors,
    sum(size)::BIGINT AS bytes_sent,
    count(*) FILTER (prediction <> 0) AS alerts
FROM scored_requests
WHERE detector = 'binary'
GROUP BY minute_start
