-- uses: records
SELECT
    line_id, ip, time, path, status,
    regexp_matches(user_agent, '^[Hh][Tt][Tt][Pp][Ss]?://') AS agent_is_link,
    NOT regexp_matches(referrer, '^([Hh][Tt][Tt][Pp][Ss]?://|-?$)') AS referrer_is_odd,
    path = '/internal/admin/access' AND status IN (200, 503) AS admin_reached
FROM records
WHERE agent_is_link OR referrer_is_odd OR admin_reached
