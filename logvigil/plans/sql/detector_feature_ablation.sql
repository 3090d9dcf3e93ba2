-- uses: blanked_rows_to_score, verdicts
SELECT
    feature,
    count(label) AS examples,
    count(*) FILTER (whole = 1 AND blanked = 0) AS alerts_lost,
    count(*) FILTER (whole = 0 AND blanked = 1) AS alerts_gained,
    count(*) FILTER (whole = label) AS correct_before,
    count(*) FILTER (blanked = label) AS correct_after
FROM unnest(['status', 'size', 'unix_time', 'ip', 'method', 'path', 'referrer', 'user_agent'])
    AS features (feature)
LEFT JOIN (
    SELECT b.variant AS feature, anomalous AS label, w.prediction AS whole, b.prediction AS blanked
    FROM verdicts w JOIN verdicts b USING (id, detector) JOIN usable_rows ON row_id = id
    WHERE detector = 'binary' AND w.variant = 'whole'
) USING (feature)
GROUP BY feature
