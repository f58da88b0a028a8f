-- query: incoming changes per arrival day, table and type, each seq once, before any filter
WITH l AS (SELECT DISTINCT ON (seq) * FROM change_lines),
c AS (SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS j FROM l)
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS change_date, json_extract_string(j, '$.table') AS source_table,
       json_extract_string(j, '$.type') AS change_type, count(*) AS changes
FROM c WHERE j IS NOT NULL AND json_type(j, '$.type') = 'VARCHAR' GROUP BY 1, 2, 3
