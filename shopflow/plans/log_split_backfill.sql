-- uses: log_records
SELECT 'dwd_start_log' AS topic, seq, 0 AS display_pos, mid, ts, is_new, CAST(NULL AS VARCHAR) AS page_id
FROM flagged WHERE has_start
UNION ALL
SELECT 'dwd_page_log', seq, 0, mid, ts, is_new, page_id FROM flagged WHERE NOT has_start AND has_page
UNION ALL
SELECT 'dwd_display_log', seq, CAST(i AS INTEGER), mid, ts, is_new, page_id
FROM flagged, range(1, n_displays + 1) r(i) WHERE n_displays > 0
