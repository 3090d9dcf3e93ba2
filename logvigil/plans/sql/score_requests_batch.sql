-- uses: rows_to_score, verdicts
SELECT id AS row_id, detector, prediction, raw_score, probability, normal_probability FROM verdicts
