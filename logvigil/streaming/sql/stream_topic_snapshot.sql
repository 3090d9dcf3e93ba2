SELECT
    message_id, topic, partition_no, decode(key) AS key_text, decode(value) AS value_text,
    timestamp AS broker_time
FROM topic_messages
