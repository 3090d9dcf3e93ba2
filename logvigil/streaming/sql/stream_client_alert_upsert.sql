-- uses: payloads, scored_requests
SELECT
    ip,
    count(*) AS alerts,
    min(event_time) AS first_alert,
    max(event_time) AS last_alert,
    last(category ORDER BY event_time, message_id) AS last_category,
    last(path ORDER BY event_time, message_id) AS last_path
FROM scored_requests LEFT JOIN class_names ON class_index = prediction
WHERE detector = 'multiclass' AND prediction <> 0 AND ip IS NOT NULL
GROUP BY ip
