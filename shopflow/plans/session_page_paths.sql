-- uses: log_records
SELECT first(seq ORDER BY ts, seq) AS entry_seq, mid, min(ts) AS entry_ts, max(ts) AS exit_ts, count(*) AS pages,
  list(page_id ORDER BY ts, seq) AS path
FROM (
  SELECT *, count(*) FILTER (WHERE last_page_id IS NULL OR last_page_id = '') OVER (
    PARTITION BY mid ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS visit
  FROM pages
) GROUP BY mid, visit
