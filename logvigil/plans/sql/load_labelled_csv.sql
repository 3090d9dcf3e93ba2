WITH split AS (
    SELECT line_id, list_transform(
        regexp_extract_all(value || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda raw: nullif(if(raw[1] = '"', replace(raw[2:-2], '""', '"'), raw), '')
    ) AS f
    FROM labelled_csv_lines
    WHERE line_no <> 0 AND regexp_full_match(value || ',', '(("([^"]|"")*"|[^",]*),){10}')
),
typed AS (
    SELECT
        *,
        TRY_CAST(regexp_extract(f[2], '^\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?$')
            AS TIMESTAMP) AS time,
        TRY_CAST(regexp_extract(f[5], '^[+-]?\d+$') AS INTEGER) AS status,
        TRY_CAST(regexp_extract(f[6], '^[+-]?\d+$') AS INTEGER) AS size,
        TRY_CAST(regexp_extract(f[9], '^[+-]?\d+$') AS INTEGER) AS anomalous
    FROM split
)
SELECT
    line_id, f[1] AS ip, time, f[3] AS method, f[4] AS path, status, size,
    f[7] AS referrer, f[8] AS user_agent, anomalous, f[10] AS category
FROM typed
WHERE (time IS NULL) = (f[2] IS NULL)
    AND (status IS NULL) = (f[5] IS NULL)
    AND (size IS NULL) = (f[6] IS NULL)
    AND (anomalous IS NULL) = (f[9] IS NULL)
