-- uses: payloads, scored_requests
SELECT
    message_id, ip, method, path, status, size, referrer, user_agent, event_time, unix_time,
    probability
FROM scored_requests
WHERE detector = 'binary' AND prediction = 1
