-- uses: ranked_scores
SELECT
    model, threshold, tp, fp,
    coalesce(tp / nullif(positives, 0), 0) AS recall,
    coalesce(fp / nullif(negatives, 0), 0) AS false_alarm_rate,
    tp / (tp + fp) AS precision,
    2 * tp / (tp + fp + positives) AS f1,
    row_number() OVER (PARTITION BY model ORDER BY f1 DESC, threshold DESC) = 1 AS is_best
FROM (
    SELECT DISTINCT
        model, raw_score AS threshold,
        count(*) FILTER (label = 1) OVER at_or_above AS tp,
        count(*) FILTER (label = 0) OVER at_or_above AS fp,
        count(*) FILTER (label = 1) OVER (PARTITION BY model) AS positives,
        count(*) FILTER (label = 0) OVER (PARTITION BY model) AS negatives
    FROM ranked_scores
    WINDOW at_or_above AS (PARTITION BY model ORDER BY raw_score DESC)
)
