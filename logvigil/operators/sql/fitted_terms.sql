-- Every value of the labelled table's text and label fields, numbered by falling frequency.
labelled_terms AS (
    SELECT
        row_id, anomalous,
        unnest(['ip', 'method', 'path', 'referrer', 'user_agent', 'anomalous', 'category'])
            AS field,
        unnest([ip, method, path, referrer, user_agent, anomalous::VARCHAR, category]) AS term
    FROM labelled_requests
),
fitted_terms AS (
    SELECT
        field, term, count(*) AS occurrences,
        row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, term) - 1 AS term_index
    FROM labelled_terms
    WHERE term IS NOT NULL
    GROUP BY field, term
)
