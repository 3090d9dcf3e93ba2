-- uses: record_terms
SELECT field, term, count(*) AS requests, min(time) AS first_seen, max(time) AS last_seen
FROM record_terms
GROUP BY field, term
