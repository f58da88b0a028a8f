-- uses: log_records
SELECT CAST(to_timestamp(ts // 1000) AT TIME ZONE 'UTC' AS DATE) AS view_date,
       json_extract_string(j, '$.displays[' || i || '].item') AS item,
       json_extract_string(j, '$.displays[' || i || '].display_type') AS display_type,
       count(*) AS impressions, count(DISTINCT mid) AS devices
FROM records, range(0, n_displays) r(i) WHERE n_displays > 0 GROUP BY 1, 2, 3
