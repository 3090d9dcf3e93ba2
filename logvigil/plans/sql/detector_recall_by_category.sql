-- uses: rows_to_score, verdicts
SELECT
    r.category,
    count(*) AS requests,
    count(*) FILTER (b.prediction <> 0) AS binary_alerts,
    count(*) FILTER (m.prediction <> 0) AS multiclass_alerts,
    count(*) FILTER (b.prediction = 0 AND m.prediction = 0) AS missed_by_both,
    count(*) FILTER (c.category = r.category) AS named_right,
    binary_alerts / requests AS binary_share
FROM to_score r
JOIN verdicts b USING (id)
JOIN verdicts m USING (id)
LEFT JOIN class_names c ON class_index = m.prediction
WHERE r.category IS NOT NULL AND b.detector = 'binary' AND m.detector = 'multiclass'
GROUP BY r.category
