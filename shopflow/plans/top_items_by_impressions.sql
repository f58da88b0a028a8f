-- uses: log_records
SELECT view_date, item, impressions, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY view_date ORDER BY impressions DESC) AS rnk FROM (
    SELECT CAST(to_timestamp(ts // 1000) AT TIME ZONE 'UTC' AS DATE) AS view_date,
           json_extract_string(j, '$.displays[' || i || '].item') AS item, count(*) AS impressions
    FROM records, range(0, n_displays) r(i) WHERE n_displays > 0 GROUP BY 1, 2
  ) WHERE item IS NOT NULL
) WHERE rnk <= 10
