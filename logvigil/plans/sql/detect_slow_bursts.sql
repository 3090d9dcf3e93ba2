-- uses: records
WITH gaps AS (
    SELECT ip, time, epoch(time - lag(time) OVER (PARTITION BY ip ORDER BY time)) AS gap
    FROM (SELECT DISTINCT ip, time FROM records WHERE time IS NOT NULL)
),
runs AS (
    SELECT
        ip, time,
        count(*) FILTER (gap NOT BETWEEN 60 AND 600) OVER (PARTITION BY ip ORDER BY time) AS run
    FROM gaps
)
SELECT
    ip,
    min(time) AS start_time,
    max(time) AS end_time,
    count(DISTINCT time) AS distinct_times,
    count(*) AS requests,
    count(DISTINCT path) AS path_count
FROM records JOIN runs USING (ip, time)
GROUP BY ip, run
HAVING distinct_times >= 30
