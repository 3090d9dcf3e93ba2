-- uses: usable_rows, fitted_terms
SELECT
    row_id, status::DOUBLE AS status, size::DOUBLE AS size, unix_time::DOUBLE AS unix_time,
    indices.* EXCLUDE (row_id)
FROM usable_rows
JOIN (
    SELECT
        row_id,
        max(feature) FILTER (field = 'ip') AS ip_idx,
        max(feature) FILTER (field = 'method') AS method_idx,
        max(feature) FILTER (field = 'path') AS path_idx,
        max(feature) FILTER (field = 'referrer') AS referrer_idx,
        max(feature) FILTER (field = 'user_agent') AS user_agent_idx,
        max(term_index::DOUBLE) FILTER (field = 'anomalous') AS binary_label,
        max(term_index::DOUBLE) FILTER (field = 'category') AS class_label
    FROM (
        SELECT *, coalesce(term_index, terms, 0)::DOUBLE AS feature
        FROM labelled_terms
        LEFT JOIN fitted_terms USING (field, term)
        LEFT JOIN (SELECT field, count(*) AS terms FROM fitted_terms GROUP BY field) USING (field)
    )
    GROUP BY row_id
) indices USING (row_id)
