-- uses: log_records
SELECT seq, mid, ts, ts - (ts % 5000 + 5000) % 5000 AS window_start,
       CAST(row_number() OVER (PARTITION BY mid, ts - (ts % 5000 + 5000) % 5000 ORDER BY ts, seq) AS INTEGER) AS position
FROM records
