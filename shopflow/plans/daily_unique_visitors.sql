-- uses: log_records
SELECT mid, CAST(to_timestamp(ts // 1000) AT TIME ZONE 'UTC' AS DATE) AS visit_date, seq, ts, page_id FROM pages
QUALIFY row_number() OVER (PARTITION BY mid, CAST(to_timestamp(ts // 1000) AT TIME ZONE 'UTC' AS DATE) ORDER BY ts, seq) = 1
