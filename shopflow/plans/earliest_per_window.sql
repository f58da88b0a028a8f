-- uses: log_records
SELECT mid, ts - (ts % 5000 + 5000) % 5000 AS window_start, seq, ts, page_id FROM pages
QUALIFY row_number() OVER (PARTITION BY mid, ts - (ts % 5000 + 5000) % 5000 ORDER BY ts, seq) = 1
