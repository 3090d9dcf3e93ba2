WITH phrases (label, phrase) AS (
    VALUES ('cc-by', 'cc by '), ('gpl', 'general public license '),
        ('reserved', 'all rights reserved ')
), split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), positions AS (
    SELECT doc_id, unnest(range(len(words))) AS position, unnest(words) AS word FROM split
), onward AS (
    SELECT doc_id, position, string_agg(word || ' ', '') OVER (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING
    ) AS content
    FROM positions
), places AS (
    SELECT doc_id, position, label FROM onward JOIN phrases ON starts_with(content, phrase)
)
SELECT doc_id, n_words, count(position) AS n_base,
    min(position) AS first_word, max(position) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(words) AS n_words FROM split) LEFT JOIN places USING (doc_id)
GROUP BY doc_id, n_words
