-- uses: payloads, typed_payloads
SELECT
    message_id, decode(key) AS event_key, topic AS event_topic, timestamp AS event_timestamp,
    ip_address, date_time, request_type, request_arg, status_code, size_number AS response_size,
    referrer, user_agent
FROM typed_payloads
