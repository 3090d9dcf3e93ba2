-- The payloads, with their numbers and times where those are valid.
typed_payloads AS (
    SELECT
        *,
        TRY_CAST(regexp_extract(status_code, '^[+-]?\d+$') AS INTEGER) AS status_number,
        TRY_CAST(regexp_extract(response_size, '^[+-]?\d+$') AS INTEGER) AS size_number,
        CASE WHEN regexp_full_match(
            date_time,
            '\d\d/[A-Za-z]{3}/\d{4}:([01]\d|2[0-3])(:[0-5]\d){2} [+-]((0\d|1[0-7])[0-5]\d|1800)'
        ) THEN date_time END AS valid_time,
        try_strptime(valid_time, '%d/%b/%Y:%H:%M:%S %z') AS event_time,
        try_strptime(valid_time[:20], '%d/%b/%Y:%H:%M:%S') AS wall_clock
    FROM payloads
)
