SELECT row_id, array_to_string(list_transform(
    [
        ip, strftime(time, '%Y-%m-%d %H:%M:%S.%g'), method, path, status::VARCHAR, size::VARCHAR,
        referrer, user_agent, anomalous::VARCHAR, category
    ],
    lambda field: if(
        regexp_matches(field, '[",\r\n]'),
        '"' || replace(field, '"', '""') || '"',
        coalesce(field, '')
    )
), ',') AS csv_line
FROM labelled_requests
