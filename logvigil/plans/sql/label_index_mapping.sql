-- uses: fitted_terms
SELECT field AS target, term AS label, occurrences, term_index::INTEGER AS label_index
FROM fitted_terms
WHERE field IN ('anomalous', 'category')
