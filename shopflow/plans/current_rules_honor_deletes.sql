-- query: the rule of each key after the whole changelog, deletions honoured
WITH ev AS (
  SELECT source_table, operate_type, sink_type, sink_table, sink_columns, sink_pk, sink_extend,
         CAST(NULL AS BIGINT) AS rs, '+I' AS op
  FROM route_rules
  UNION ALL
  SELECT source_table, operate_type, sink_type, sink_table, sink_columns, sink_pk, sink_extend, rule_seq, op
  FROM rule_changes WHERE op IN ('+I', '+U', '-D')
)
SELECT source_table, operate_type, sink_type, sink_table, sink_columns, sink_pk, sink_extend FROM ev
QUALIFY row_number() OVER (PARTITION BY source_table, operate_type ORDER BY rs DESC NULLS LAST) = 1 AND op <> '-D'
