-- uses: log_records
SELECT CAST(to_timestamp(ts // 1000) AT TIME ZONE 'UTC' AS DATE) AS launch_date, channel, start_entry AS entry,
       count(*) AS launches, count(DISTINCT mid) AS devices
FROM records WHERE has_start GROUP BY 1, 2, 3
