-- uses: log_records
SELECT to_timestamp((ts - (ts % 3600000 + 3600000) % 3600000) // 1000) AS hour_start,
       count(*) AS views, count(DISTINCT mid) AS visitors
FROM pages GROUP BY 1
