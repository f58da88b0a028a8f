-- uses: log_records
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS arrival_date,
       CASE WHEN d < 0 THEN 'negative' WHEN d <= 5000 THEN 'le_5s' WHEN d <= 60000 THEN 'le_1m'
            WHEN d <= 3600000 THEN 'le_1h' ELSE 'over_1h' END AS bucket,
       count(*) AS records, max(d) AS max_delay_ms
FROM (SELECT *, epoch_us(received_at) // 1000 - ts AS d FROM records) GROUP BY 1, 2
