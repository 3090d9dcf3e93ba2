-- uses: records_to_score, verdicts
SELECT
    time::DATE AS log_date, m.prediction, category,
    count(*) AS requests,
    count(DISTINCT ip) AS client_count,
    count(*) FILTER (b.prediction <> 0) AS binary_alerts
FROM to_score
JOIN verdicts m USING (id)
JOIN verdicts b USING (id)
LEFT JOIN class_names ON class_index = m.prediction
WHERE m.detector = 'multiclass' AND b.detector = 'binary'
GROUP BY ALL
