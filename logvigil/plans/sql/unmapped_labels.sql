SELECT category, count(*) AS occurrences, min(row_id) AS first_row_id
FROM labelled_requests ANTI JOIN class_names USING (category)
WHERE category IS NOT NULL
GROUP BY category
