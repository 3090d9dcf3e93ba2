-- uses: payloads, scored_requests
SELECT
    ip, a.event_time, a.alerts,
    count(*) AS recent_requests,
    count(*) FILTER (r.status >= 400) AS recent_errors,
    sum(r.size)::BIGINT AS recent_bytes,
    count(*) FILTER (r.prediction <> 0) AS recent_alerts
FROM (
    SELECT ip, event_time, unix_time, count(*) AS alerts
    FROM scored_requests
    WHERE detector = 'binary' AND prediction <> 0
    GROUP BY ALL
) a
JOIN scored_requests r USING (ip)
WHERE r.detector = 'binary' AND a.unix_time - r.unix_time BETWEEN 0 AND 60
GROUP BY ALL
