-- uses: typed_payloads
-- The payloads that have a valid time, under the names that detectors use.
requests AS (
    SELECT
        *,
        ip_address AS ip, request_type AS method, request_arg AS path,
        regexp_replace(request_arg, ' HTTP/\S*$', '') AS bare_path,
        coalesce(status_number, 0) AS status,
        coalesce(size_number, 0) AS size,
        epoch(event_time)::BIGINT AS unix_time,
        timezone('UTC', event_time)::DATE AS event_date
    FROM typed_payloads
    WHERE event_time IS NOT NULL
)
