-- uses: ranked_scores
-- Each binary model's area under the ROC curve, from the rank sum of its positives.
binary_areas AS (
    SELECT
        model,
        count(*) FILTER (label = 1) AS positives,
        count(*) FILTER (label = 0) AS negatives,
        (sum(mid_rank) FILTER (label = 1) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS auc
    FROM (SELECT DISTINCT model FROM past_binary_scores)
    LEFT JOIN (
        SELECT model, label, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
        FROM ranked_scores
        WINDOW by_score AS (PARTITION BY model ORDER BY raw_score)
    ) USING (model)
    GROUP BY model
)
