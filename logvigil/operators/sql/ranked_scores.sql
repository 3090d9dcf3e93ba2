-- The logged scores that can be ranked.
ranked_scores AS (
    SELECT * FROM past_binary_scores WHERE label IN (0, 1) AND NOT isnan(raw_score)
)
