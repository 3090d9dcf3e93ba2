-- uses: inspected_lines
records AS (SELECT * FROM inspected_lines WHERE is_record)
