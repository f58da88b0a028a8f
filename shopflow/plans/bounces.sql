-- uses: log_records
SELECT seq, mid, ts, page_id FROM (
  SELECT *, lead(ts) OVER w AS next_ts, lead(last_page_id) OVER w AS next_last
  FROM pages WINDOW w AS (PARTITION BY mid ORDER BY ts, seq)
) WHERE (last_page_id IS NULL OR last_page_id = '')
  AND NOT (next_ts IS NOT NULL AND next_last IS NOT NULL AND next_last <> '' AND next_ts - ts < 30000)
