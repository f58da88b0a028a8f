-- uses: log_records
SELECT CAST(to_timestamp(ts // 1000) AT TIME ZONE 'UTC' AS DATE) AS entry_date, count(*) AS entries,
       count(*) FILTER (WHERE bounced) AS bounced, count(*) FILTER (WHERE bounced) / count(*) AS bounce_rate
FROM (
  SELECT *, NOT (next_ts IS NOT NULL AND next_last IS NOT NULL AND next_last <> '' AND next_ts - ts < 30000) AS bounced
  FROM (SELECT *, lead(ts) OVER w AS next_ts, lead(last_page_id) OVER w AS next_last
        FROM pages WINDOW w AS (PARTITION BY mid ORDER BY ts, seq))
  WHERE last_page_id IS NULL OR last_page_id = ''
) GROUP BY 1
