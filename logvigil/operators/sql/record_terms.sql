-- uses: records
-- The six profiled fields of each record, one per row.
record_terms AS (
    SELECT
        time,
        unnest(['ip', 'method', 'path', 'status', 'referrer', 'user_agent']) AS field,
        unnest([ip, method, path, status::VARCHAR, referrer, user_agent]) AS term
    FROM records
)
