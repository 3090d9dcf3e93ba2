-- uses: records
to_score AS (
    SELECT
        line_id AS id, 'as logged' AS variant, epoch(time)::BIGINT AS unix_time,
        * REPLACE (coalesce(size, 0) AS size)
    FROM records
    WHERE time IS NOT NULL
)
