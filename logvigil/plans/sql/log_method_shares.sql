-- uses: records
SELECT method, count(*) AS requests, count(*) / (SELECT count(*) FROM records) AS share
FROM records
GROUP BY method
