WITH delays AS (
    SELECT time::DATE AS request_date, anomalous, deliveries,
        floor(epoch(known_at))::BIGINT - floor(epoch(time))::BIGINT + 12600 AS delay
    FROM labelled_requests
    LEFT JOIN (
        SELECT row_id, min(labelled_at) AS known_at, count(*) AS deliveries
        FROM label_arrivals
        GROUP BY row_id
    ) USING (row_id)
    WHERE time IS NOT NULL
)
SELECT
    request_date,
    count(*) AS requests,
    count(delay) AS known,
    count(*) FILTER (delay <= 86400) AS known_within_a_day,
    count(*) FILTER (delay IS NULL AND anomalous = 1) AS unknown_anomalies,
    count(*) FILTER (deliveries > 1) AS redelivered,
    avg(delay) AS mean_delay_seconds,
    max(delay) AS max_delay_seconds
FROM delays
GROUP BY request_date
