-- uses: log_records
SELECT page_id, count(*) AS devices FROM (
  SELECT page_id FROM pages QUALIFY row_number() OVER (PARTITION BY mid ORDER BY ts, seq) = 1
) GROUP BY page_id
