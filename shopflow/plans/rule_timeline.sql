-- query: versions of each rule; -D ends the open version, -U alone ends nothing
WITH ev AS (
  SELECT source_table, operate_type, sink_type, sink_table, sink_columns,
         CAST(NULL AS TIMESTAMPTZ) AS started, CAST(NULL AS BIGINT) AS rs, true AS starts
  FROM route_rules
  UNION ALL
  SELECT source_table, operate_type, sink_type, sink_table, sink_columns, changed_at, rule_seq, op IN ('+I', '+U')
  FROM rule_changes WHERE op IN ('+I', '+U', '-D')
)
SELECT source_table, operate_type, sink_type, sink_table, sink_columns, started AS valid_from,
       lead(started) OVER (PARTITION BY source_table, operate_type ORDER BY rs NULLS FIRST) AS valid_to
FROM ev QUALIFY starts
