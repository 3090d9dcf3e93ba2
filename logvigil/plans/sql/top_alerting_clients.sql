-- uses: payloads, scored_requests
SELECT
    event_date,
    row_number() OVER (PARTITION BY event_date ORDER BY sum(prediction) DESC, ip)::INTEGER AS place,
    ip,
    count(*) FILTER (prediction <> 0) AS alerts,
    count(*) AS requests,
    min(event_time) FILTER (prediction <> 0) AS first_alert,
    max(event_time) FILTER (prediction <> 0) AS last_alert
FROM scored_requests
WHERE detector = 'binary' AND ip IS NOT NULL
GROUP BY event_date, ip
HAVING alerts > 0
QUALIFY place <= 10
