-- uses: log_records
SELECT collector, to_timestamp((epoch_us(received_at) // 3600000000) * 3600) AS hour_start,
       count(*) AS lines, count(*) FILTER (WHERE reason IS NOT NULL) AS invalid
FROM classified GROUP BY 1, 2
