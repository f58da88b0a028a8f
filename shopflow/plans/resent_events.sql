-- uses: log_records
SELECT min(mid) AS mid, min(ts) AS ts, count(*) AS copies, min(seq) AS first_seq
FROM records GROUP BY body HAVING count(*) >= 2
