-- uses: fitted_terms
SELECT
    field,
    count(DISTINCT term) AS terms,
    count(DISTINCT term) FILTER (term_index < 1023) AS kept_terms,
    arg_max(term, term_index) FILTER (term_index < 1023) AS last_term,
    count(row_id) FILTER (term_index < 1023) AS kept_rows,
    count(row_id) - kept_rows AS other_rows,
    count(row_id) FILTER (anomalous = 1 AND coalesce(term_index, 1023) >= 1023) AS other_anomalies,
    coalesce(kept_rows / nullif(count(row_id), 0), 0) AS coverage
FROM (SELECT unnest(['ip', 'method', 'path', 'referrer', 'user_agent']) AS field)
LEFT JOIN labelled_terms USING (field)
LEFT JOIN fitted_terms USING (field, term)
GROUP BY field
