SELECT
    category,
    count(*) AS requests,
    count(*) / (SELECT count(*) FROM labelled_requests) AS share,
    count(*) FILTER (time IS NULL OR status IS NULL OR size IS NULL) AS unusable,
    count(category) FILTER (anomalous IS DISTINCT FROM if(category = 'not anomalous', 0, 1))
        AS conflicting,
    count(*) - count(
        DISTINCT (ip, time, method, path, status, size, referrer, user_agent, anomalous)
    ) AS repeats
FROM labelled_requests
GROUP BY category
