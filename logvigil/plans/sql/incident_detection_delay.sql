-- uses: rows_to_score, verdicts
WITH marked AS (
    SELECT
        category, time, prediction,
        time > lag(time) OVER (PARTITION BY category ORDER BY time)
            + to_seconds(CASE category WHEN 'ddos' THEN 2 WHEN 'error_spike' THEN 60 ELSE 600 END)
            AS opens
    FROM to_score JOIN verdicts USING (id)
    WHERE detector = 'binary' AND category IN ('ddos', 'error_spike', 'slow_burst')
)
SELECT
    category,
    min(time) AS start_time,
    max(time) AS end_time,
    count(*) AS requests,
    count(*) FILTER (prediction <> 0) AS alerts,
    (epoch_us(min(time) FILTER (prediction <> 0)) - epoch_us(min(time))) // 1000 AS delay_ms
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY category ORDER BY time) AS incident
    FROM marked
)
GROUP BY category, incident
