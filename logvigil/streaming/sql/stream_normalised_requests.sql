-- uses: payloads, requests
SELECT message_id, ip, method, path, status, size, referrer, user_agent, event_time, unix_time
FROM requests
