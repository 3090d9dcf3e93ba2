-- The labelled rows that have all three numeric features.
usable_rows AS (
    SELECT *, floor(epoch(time))::BIGINT AS unix_time
    FROM labelled_requests
    WHERE time IS NOT NULL AND status IS NOT NULL AND size IS NOT NULL
)
