SELECT
    row_id,
    count(*) OVER site_minute AS site_requests_60s,
    if(ip IS NULL, NULL, count(*) OVER client_minute) AS client_requests_60s,
    if(ip IS NULL, NULL, count(*) FILTER (status >= 400) OVER client_minute) AS client_errors_60s,
    if(ip IS NULL, NULL, count(*) OVER client_hour) AS client_requests_1h,
    if(ip IS NULL, NULL, (micros - max(micros) OVER client_past) // 1000) AS client_gap_ms
FROM (SELECT *, epoch_us(time) AS micros FROM labelled_requests WHERE time IS NOT NULL)
WINDOW
    site_minute AS (ORDER BY micros RANGE 59999999 PRECEDING),
    client_minute AS (PARTITION BY ip ORDER BY micros RANGE 59999999 PRECEDING),
    client_hour AS (PARTITION BY ip ORDER BY micros RANGE 3599999999 PRECEDING),
    client_past AS (
        PARTITION BY ip ORDER BY micros RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
