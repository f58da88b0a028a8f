-- uses: log_records
SELECT first_date, CAST(d - first_date AS INTEGER) AS days_later, count(*) AS devices,
  count(*) / max(count(*) FILTER (WHERE d = first_date)) OVER (PARTITION BY first_date) AS retention
FROM (
  SELECT mid, d, min(d) OVER (PARTITION BY mid) AS first_date
  FROM (SELECT DISTINCT mid, CAST(to_timestamp(ts // 1000) AT TIME ZONE 'UTC' AS DATE) AS d FROM pages)
) GROUP BY first_date, d
