-- uses: records
WITH RECURSIVE kept AS (
    SELECT path, size::HUGEINT AS size, 0 AS rounds, count(*) OVER (PARTITION BY path) AS requests
    FROM records
    WHERE status = 200 AND size IS NOT NULL
    QUALIFY requests >= 30
    UNION ALL
    SELECT path, size, rounds + 1, requests
    FROM (
        SELECT
            *,
            count(*) OVER by_path * size - sum(size) OVER by_path AS excess,
            count(*) OVER by_path * sum(size * size) OVER by_path
                - sum(size) OVER by_path * sum(size) OVER by_path AS spread,
            excess > 0 AND excess * excess > 9 * spread AS is_oversized
        FROM kept
        WINDOW by_path AS (PARTITION BY path)
    )
    QUALIFY bool_or(is_oversized) OVER (PARTITION BY path) AND NOT is_oversized
)
SELECT
    path, requests, requests - count(*) AS removed, rounds,
    avg(size) AS mean_size, max(size)::BIGINT AS max_size
FROM kept
GROUP BY path, requests, rounds
QUALIFY rounds = max(rounds) OVER (PARTITION BY path)
