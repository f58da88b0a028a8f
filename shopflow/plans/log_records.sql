-- Shared DuckDB CTEs: valid behaviour-log records, each seq once, with the corrected flag.
lines AS (
  SELECT DISTINCT ON (seq) seq, topic_part, received_at, collector, body FROM log_lines
),
checked AS (
  SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS j
  FROM lines
),
typed AS (
  SELECT *,
    CASE WHEN j IS NOT NULL THEN json_type(j, '$.common.mid') END AS mid_type,
    CASE WHEN j IS NOT NULL THEN json_extract_string(j, '$.common.mid') END AS mid_text,
    CASE WHEN j IS NOT NULL THEN json_type(j, '$.ts') END AS ts_type,
    CASE WHEN j IS NOT NULL THEN json_extract_string(j, '$.ts') END AS ts_text
  FROM checked
),
classified AS (
  SELECT *,
    CASE WHEN j IS NULL THEN 'bad_json'
         WHEN mid_type IS DISTINCT FROM 'VARCHAR' OR mid_text = '' THEN 'no_mid'
         WHEN ts_type IN ('BIGINT', 'UBIGINT') THEN NULL
         WHEN ts_type = 'VARCHAR' AND regexp_full_match(ts_text, '[0-9]+') THEN NULL
         ELSE 'no_ts'
    END AS reason
  FROM typed
),
records AS (
  SELECT seq, received_at, collector, body, j, mid_text AS mid, CAST(ts_text AS BIGINT) AS ts,
    json_extract_string(j, '$.common.is_new') AS claimed_is_new,
    coalesce(json_type(j, '$.start') <> 'NULL', false) AS has_start,
    coalesce(json_type(j, '$.page') <> 'NULL', false) AS has_page,
    json_extract_string(j, '$.page.page_id') AS page_id,
    json_extract_string(j, '$.page.last_page_id') AS last_page_id,
    json_extract_string(j, '$.common.ch') AS channel,
    json_extract_string(j, '$.start.entry') AS start_entry,
    CASE WHEN json_type(j, '$.displays') = 'ARRAY' THEN CAST(json_array_length(j, '$.displays') AS INTEGER) ELSE 0 END AS n_displays
  FROM classified WHERE reason IS NULL
),
flagged AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY mid ORDER BY ts, seq) = 1 THEN '1' ELSE '0' END AS is_new
  FROM records
),
pages AS (
  SELECT * FROM records WHERE has_page AND NOT has_start
)
