-- uses: payloads, aligned_requests_to_score, verdicts
SELECT
    detector, s.prediction AS served, a.prediction AS aligned,
    count(*) AS requests,
    count(*) / (SELECT count(*) FROM requests) AS share
FROM verdicts s JOIN verdicts a USING (id, detector)
WHERE s.variant = 'served' AND a.variant = 'aligned'
GROUP BY detector, served, aligned
