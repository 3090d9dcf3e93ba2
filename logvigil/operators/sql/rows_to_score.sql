-- uses: usable_rows
to_score AS (SELECT row_id AS id, 'as stored' AS variant, * FROM usable_rows)
