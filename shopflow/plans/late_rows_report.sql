-- uses: log_records
SELECT seq, mid, ts, window_end, prior_max - ts AS behind_ms, received_at FROM (
  SELECT *, ts - (ts % 5000 + 5000) % 5000 + 5000 AS window_end,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM records
) WHERE prior_max >= window_end + 5000
