-- uses: payloads, requests
SELECT
    event_date, t.field,
    count(*) AS requests,
    count(*) FILTER (term_index IS NULL) AS unseen,
    count(DISTINCT t.term) FILTER (term_index IS NULL) AS unseen_terms,
    unseen / count(*) AS unseen_share
FROM (
    SELECT
        event_date,
        unnest(['ip', 'method', 'path', 'referrer', 'user_agent', 'bare_path']) AS field,
        unnest([ip, method, path, referrer, user_agent, bare_path]) AS term
    FROM requests
) t
LEFT JOIN saved_vocabulary v
    ON v.field = if(t.field = 'bare_path', 'path', t.field) AND v.term = t.term
GROUP BY event_date, t.field
