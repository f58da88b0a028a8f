-- uses: log_records
SELECT mid, seq, ts, page_id, last_page_id FROM pages
QUALIFY row_number() OVER (PARTITION BY mid ORDER BY ts, seq) = 1
