SELECT
    model, prediction, category, count(*) AS requests,
    row_number() OVER (PARTITION BY model ORDER BY category NULLS LAST, prediction)::INTEGER
        AS sort_no
FROM past_class_scores LEFT JOIN class_names ON class_index = prediction
WHERE NOT isnan(prediction)
GROUP BY model, prediction, category
