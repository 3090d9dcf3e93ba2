-- uses: published_payloads, scored_requests
SELECT log_file, line_no, event_time AS time, category AS type
FROM scored_requests LEFT JOIN class_names ON class_index = prediction
WHERE detector = 'multiclass' AND prediction <> 0
