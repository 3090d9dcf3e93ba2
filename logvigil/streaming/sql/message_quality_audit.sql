-- uses: payloads, typed_payloads
SELECT
    broker_date,
    CASE
        WHEN NOT is_object THEN 'not_object'
        WHEN event_time IS NULL THEN 'bad_time'
        WHEN status_number IS NULL THEN 'status_defaulted'
        WHEN size_number IS NULL THEN 'size_defaulted'
        WHEN ip_address || request_type || request_arg || referrer || user_agent IS NULL
            THEN 'missing_text'
        ELSE 'clean'
    END AS outcome,
    count(*) AS messages,
    min(message_id) AS first_message_id
FROM typed_payloads
GROUP BY broker_date, outcome
