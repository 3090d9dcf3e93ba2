-- uses: payloads, scored_requests
SELECT
    message_id, ip, method, path, status, size, referrer, user_agent, event_time, unix_time,
    prediction, category, probability
FROM scored_requests LEFT JOIN class_names ON class_index = prediction
WHERE detector = 'multiclass' AND prediction <> 0
