WITH RECURSIVE visits AS (
    SELECT ip, min(ip) OVER (PARTITION BY path, date_trunc('minute', time)) AS leader
    FROM labelled_requests
    WHERE category = 'ddos' AND ip IS NOT NULL AND time IS NOT NULL AND path IS NOT NULL
),
links AS (SELECT ip, leader AS other FROM visits UNION SELECT leader, ip FROM visits),
reached AS (
    SELECT DISTINCT ip, leader AS network FROM visits
    UNION
    SELECT other, network FROM reached JOIN links USING (ip) WHERE network < other
)
SELECT ip, network, count(*) OVER (PARTITION BY network) AS network_size, requests
FROM (SELECT ip, min(network) AS network FROM reached GROUP BY ip)
JOIN (SELECT ip, count(*) AS requests FROM visits GROUP BY ip) USING (ip)
