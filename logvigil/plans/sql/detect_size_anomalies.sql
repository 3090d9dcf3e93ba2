-- uses: records
SELECT *, if(normal_max > 0, size / normal_max, NULL) AS ratio
FROM (
    SELECT line_id, ip, time, path, size, (
        SELECT max(size)::BIGINT FROM labelled_requests
        WHERE anomalous = 0 AND category = 'not anomalous'
    ) AS normal_max
    FROM records
)
WHERE size > normal_max
