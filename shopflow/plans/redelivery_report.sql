-- uses: log_records
SELECT l.seq, l.deliveries, l.received_at, j.reason IS NULL AS valid
FROM (SELECT seq, count(*) AS deliveries, min(received_at) AS received_at FROM log_lines GROUP BY seq HAVING count(*) >= 2) l
JOIN classified j USING (seq)
