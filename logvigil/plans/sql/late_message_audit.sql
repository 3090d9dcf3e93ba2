-- uses: payloads, requests
SELECT
    partition_no,
    count(*) AS requests,
    count(*) FILTER (lag > 0) AS out_of_order,
    count(*) FILTER (lag > 10) AS late_10s,
    count(*) FILTER (lag > 3600) AS late_1h,
    max(lag) AS max_lag_s
FROM (
    SELECT *, max(unix_time) OVER (PARTITION BY partition_no ORDER BY message_id) - unix_time AS lag
    FROM requests
)
GROUP BY partition_no
