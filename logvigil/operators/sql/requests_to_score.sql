-- uses: requests
to_score AS (SELECT message_id AS id, 'as sent' AS variant, * FROM requests)
