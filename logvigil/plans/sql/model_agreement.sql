WITH verdicts AS (
    SELECT DISTINCT request_id, model, label, prediction
    FROM past_binary_scores
    WHERE prediction IN (0, 1)
)
SELECT
    a.model AS model_a, b.model AS model_b,
    count(*) AS shared,
    count(*) FILTER (a.prediction = 1 AND b.prediction = 1) AS both_flag,
    count(*) FILTER (a.prediction = 1 AND b.prediction = 0) AS only_a,
    count(*) FILTER (a.prediction = 0 AND b.prediction = 1) AS only_b,
    count(*) FILTER (a.prediction = 0 AND b.prediction = 0) AS neither_flags,
    count(*) FILTER (a.prediction <> b.prediction AND a.prediction = a.label) AS a_right,
    count(*) FILTER (a.prediction <> b.prediction AND b.prediction = b.label) AS b_right,
    (both_flag + neither_flags) / shared AS agreement
FROM verdicts a JOIN verdicts b ON a.request_id = b.request_id AND a.model < b.model
GROUP BY a.model, b.model
