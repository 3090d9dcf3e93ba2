-- Each binary model's confusion counts and the rates that follow from them.
binary_rates AS (
    SELECT
        model,
        count(*) FILTER (label = 1 AND prediction = 1) AS tp,
        count(*) FILTER (label = 0 AND prediction = 0) AS tn,
        count(*) FILTER (label = 0 AND prediction = 1) AS fp,
        count(*) FILTER (label = 1 AND prediction = 0) AS fn,
        coalesce((tp + tn) / nullif(tp + tn + fp + fn, 0), 0) AS accuracy,
        coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
        coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
        coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1
    FROM past_binary_scores
    GROUP BY model
)
