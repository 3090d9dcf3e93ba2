SELECT
    model, label, prediction, l.category AS label_name, p.category AS prediction_name,
    count(*) AS requests,
    count(*) / sum(count(*)) OVER (PARTITION BY model, label) AS label_share,
    count(*) / sum(count(*)) OVER (PARTITION BY model, prediction) AS prediction_share
FROM past_class_scores
LEFT JOIN class_names l ON l.class_index = label
LEFT JOIN class_names p ON p.class_index = prediction
WHERE NOT isnan(label) AND NOT isnan(prediction)
GROUP BY model, label, prediction, l.category, p.category
