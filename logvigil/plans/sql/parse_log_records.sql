-- uses: records
SELECT line_id, ip, time, method, path, status, size, referrer, user_agent FROM records
