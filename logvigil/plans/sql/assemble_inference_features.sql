WITH texts AS (
    SELECT
        *,
        unnest(['ip', 'method', 'path', 'referrer', 'user_agent']) AS field,
        unnest([ip, method, path, referrer, user_agent]) AS term
    FROM labelled_requests
),
indexed AS (
    SELECT *, coalesce(term_index, terms, 0)::DOUBLE AS feature
    FROM texts
    LEFT JOIN saved_vocabulary USING (field, term)
    LEFT JOIN (SELECT field, count(*) AS terms FROM saved_vocabulary GROUP BY field) USING (field)
)
SELECT
    row_id,
    coalesce(max(status), 'NaN'::DOUBLE) AS status,
    coalesce(max(size), 'NaN'::DOUBLE) AS size,
    coalesce(floor(epoch(max(time))), 'NaN'::DOUBLE) AS unix_time,
    max(feature) FILTER (field = 'ip') AS ip_idx,
    max(feature) FILTER (field = 'method') AS method_idx,
    max(feature) FILTER (field = 'path') AS path_idx,
    max(feature) FILTER (field = 'referrer') AS referrer_idx,
    max(feature) FILTER (field = 'user_agent') AS user_agent_idx
FROM indexed
GROUP BY row_id
