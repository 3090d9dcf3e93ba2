-- uses: payloads, scored_requests
SELECT
    partition_no, broker_date,
    count(*) AS events,
    count(*) FILTER (prediction <> 0) AS alerts,
    max(message_id) AS last_message_id
FROM payloads LEFT JOIN verdicts ON id = message_id AND detector = 'binary'
GROUP BY partition_no, broker_date
