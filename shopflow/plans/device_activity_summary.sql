-- uses: log_records
SELECT mid, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS records,
       count(*) FILTER (WHERE has_start) AS launches,
       count(*) FILTER (WHERE has_page AND NOT has_start) AS page_views,
       sum(n_displays) AS impressions,
       count(DISTINCT CAST(to_timestamp(ts // 1000) AT TIME ZONE 'UTC' AS DATE)) AS active_days
FROM records GROUP BY mid
