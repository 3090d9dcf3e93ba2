-- uses: wire_events
-- The payloads that publishing the log gives, in place of those of the topic.
payloads AS (
    SELECT line_id AS message_id, * REPLACE (
        status_code::VARCHAR AS status_code, response_size::VARCHAR AS response_size
    )
    FROM wire_events
)
