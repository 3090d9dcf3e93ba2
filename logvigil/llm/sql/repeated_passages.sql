-- Texts are spelt in hexadecimal, two digits a byte, so that they can be cut between any two bytes.
WITH texts AS (
    SELECT doc_id, hex(coalesce(text, '')) AS digits, strlen(coalesce(text, '')) AS n_bytes
    FROM documents
), positions AS (
    SELECT doc_id, unnest(range(n_bytes)) AS position,
        unnest(regexp_extract_all(digits, '..')) AS byte
    FROM texts
), windows AS (
    SELECT *, string_agg(byte, '') OVER (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
    ) AS content
    FROM positions
), judged AS (
    SELECT doc_id, position, byte,
        len(content) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY content) AS repeats
    FROM windows
), covered AS (
    SELECT *,
        bool_or(repeats) OVER (in_order ROWS 49 PRECEDING) AS removed,
        bool_or(repeats) OVER (in_order ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS continues
    FROM judged
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY position)
)
SELECT doc_id, n_bytes,
    count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (removed AND continues IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY position) FILTER (NOT removed), '')))
        AS kept_sha256
FROM (SELECT doc_id, n_bytes FROM texts) LEFT JOIN covered USING (doc_id)
GROUP BY doc_id, n_bytes
