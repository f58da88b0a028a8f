-- uses: log_records
SELECT CAST(to_timestamp(ts // 1000) AT TIME ZONE 'UTC' AS DATE) AS visit_date, count(DISTINCT mid) AS visitors
FROM pages GROUP BY 1
