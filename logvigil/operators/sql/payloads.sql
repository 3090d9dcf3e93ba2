-- Every message, with the members of its JSON object as text.
payloads AS (
    SELECT
        message_id, topic, partition_no, key, value, timestamp,
        timezone('UTC', timestamp)::DATE AS broker_date,
        object IS NOT NULL AS is_object,
        object ->> 'ip_address' AS ip_address,
        object ->> 'date_time' AS date_time,
        object ->> 'request_type' AS request_type,
        object ->> 'request_arg' AS request_arg,
        object ->> 'status_code' AS status_code,
        object ->> 'response_size' AS response_size,
        object ->> 'referrer' AS referrer,
        object ->> 'user_agent' AS user_agent
    FROM (
        SELECT *, try(if(json_type(decode(value)) = 'OBJECT', decode(value), NULL)) AS object
        FROM topic_messages
    )
)
