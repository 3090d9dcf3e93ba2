-- uses: record_terms
SELECT
    field, term,
    row_number() OVER (PARTITION BY field ORDER BY term) - 1 AS pool_index,
    count(*) OVER (PARTITION BY field) AS pool_size
FROM (SELECT DISTINCT field, term FROM record_terms)
