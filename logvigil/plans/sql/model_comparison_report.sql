-- uses: binary_rates, binary_areas, class_rates
SELECT
    *,
    format('{:.3f}', round(score, 3)) AS score_text,
    coalesce(max(score) OVER (PARTITION BY task, metric) - score <= 1e-9, false) AS is_best
FROM (
    SELECT
        'binary' AS task, model,
        unnest(['AUC', 'Accuracy', 'Precision', 'Recall', 'F1 Score']) AS metric,
        unnest([auc, accuracy, precision, recall, f1]) AS score
    FROM binary_rates JOIN binary_areas USING (model)
    UNION ALL
    SELECT
        'multiclass', model,
        unnest(['Accuracy', 'Precision', 'Recall', 'F1 Score']),
        unnest([accuracy, precision, recall, f1])
    FROM class_rates
)
