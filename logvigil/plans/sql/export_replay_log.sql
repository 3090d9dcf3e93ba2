SELECT
    row_id,
    row_number() OVER (ORDER BY time, row_id) - 1 AS line_no,
    format(
        '{} - - [{} +0330] "{} {} HTTP/1.1" {} {} "{}" "{}"',
        ip, strftime(time, '%d/%b/%Y:%H:%M:%S'), method, path, status,
        coalesce(size::VARCHAR, '-'), coalesce(referrer, ''), coalesce(user_agent, '')
    ) AS line
FROM labelled_requests
WHERE COLUMNS(['ip', 'time', 'method', 'path', 'status']) IS NOT NULL
