-- uses: payloads, requests
SELECT DISTINCT ON (key, value)
    decode(key) AS event_key, ip, method, path, status, size, referrer, user_agent, event_time,
    unix_time
FROM requests
