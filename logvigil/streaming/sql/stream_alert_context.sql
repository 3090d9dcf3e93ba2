-- uses: payloads, scored_requests
SELECT
    a.message_id AS alert_id, r.message_id, ip,
    (a.unix_time - r.unix_time)::INTEGER AS seconds_before, r.path, r.status
FROM scored_requests a JOIN requests r USING (ip)
WHERE detector = 'binary' AND prediction <> 0
    AND a.unix_time - r.unix_time BETWEEN 0 AND 60
    AND a.message_id <> r.message_id
