-- Each multiclass model's metrics: every counted row takes those of its true class.
class_rates AS (
    SELECT
        model,
        count(hit) AS scored,
        coalesce(avg(hit), 0) AS accuracy,
        coalesce(avg(p), 0) AS precision,
        coalesce(avg(r), 0) AS recall,
        coalesce(avg(coalesce(2 * p * r / nullif(p + r, 0), 0)), 0) AS f1
    FROM (SELECT DISTINCT model FROM past_class_scores)
    LEFT JOIN (
        SELECT
            model, hit,
            max(hit * predicted_right) OVER (PARTITION BY model, label) AS p,
            avg(hit) OVER (PARTITION BY model, label) AS r
        FROM (
            SELECT
                *, (label = prediction)::INTEGER AS hit,
                avg(hit) OVER (PARTITION BY model, prediction) AS predicted_right
            FROM past_class_scores
            WHERE NOT isnan(label) AND NOT isnan(prediction)
        )
    ) USING (model)
    GROUP BY model
)
