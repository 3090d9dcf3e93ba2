-- uses: records
SELECT count(*) AS records, min(size) AS min_size, max(size) AS max_size, max(time) AS last_time
FROM records
