-- uses: log_records
SELECT CAST(to_timestamp(ts // 1000) AT TIME ZONE 'UTC' AS DATE) AS first_date, count(*) AS new_devices
FROM flagged WHERE is_new = '1' GROUP BY 1
