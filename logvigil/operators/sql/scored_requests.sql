-- uses: requests_to_score, verdicts
scored_requests AS (SELECT * FROM to_score JOIN verdicts USING (id, variant))
