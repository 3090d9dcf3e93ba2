-- uses: payloads, requests
WITH sides AS (
    SELECT false AS is_live, [ip, method, path, status::VARCHAR, referrer, user_agent] AS terms
    FROM labelled_requests
    UNION ALL
    SELECT true, [ip, method, bare_path, status::VARCHAR, referrer, user_agent] FROM requests
),
shares AS (
    SELECT
        field,
        count(*) FILTER (NOT is_live) AS trained,
        count(*) FILTER (is_live) AS live,
        trained / nullif(sum(trained) OVER (PARTITION BY field), 0) AS trained_share,
        live / nullif(sum(live) OVER (PARTITION BY field), 0) AS live_share
    FROM (
        SELECT
            is_live,
            unnest(['ip', 'method', 'path', 'status', 'referrer', 'user_agent']) AS field,
            unnest(terms) AS term
        FROM sides
    )
    WHERE term IS NOT NULL
    GROUP BY field, term
)
SELECT
    field,
    count(*) FILTER (trained > 0) AS training_terms,
    count(*) FILTER (live > 0) AS live_terms,
    count(*) FILTER (trained > 0 AND live > 0) AS shared_terms,
    sum(abs(trained_share - live_share)) / 2 AS distance
FROM (SELECT unnest(['ip', 'method', 'path', 'status', 'referrer', 'user_agent']) AS field)
LEFT JOIN shares USING (field)
GROUP BY field
