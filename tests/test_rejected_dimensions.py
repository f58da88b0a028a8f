"""Dimension changes without a key value, counted again row by row in Python."""

from __future__ import annotations

import json
from collections import Counter

from shopflow.plans import change_reports


def test_depot_changes_without_a_key(spark, small_dir):
    """The depot's rules never change, so its part of the report is easy to state directly."""
    rules = {(r.source_table, r.operate_type): r for r in spark.read.parquet(f"{small_dir}/depot_rules.parquet").collect()}
    expected: Counter = Counter()
    for row in {r.seq: r for r in spark.read.parquet(f"{small_dir}/depot_changes.parquet").collect()}.values():
        try:
            change = json.loads(row.body or "")
        except ValueError:
            continue
        kind, data = change.get("type"), change.get("data")
        if not isinstance(kind, str) or not isinstance(data, dict):
            continue
        filled = {k: v for k, v in data.items() if v is not None}
        insert = "insert" in kind and change.get("database") is not None and change.get("table") is not None
        long_update = "update" in kind and len(json.dumps(filled, separators=(",", ":"), ensure_ascii=False)) > 10
        rule = rules.get((change.get("table"), kind.replace("bootstrap-", "")))
        if (insert or long_update) and rule and rule.sink_type.lower() == "hbase":
            keys = [k.strip() for k in (rule.sink_pk or "id").split(",") if k.strip()]
            if any(k not in filled for k in keys):
                expected[rule.sink_table, row.received_at.date()] += 1
    assert expected
    found = {(r.dim_table, r.reject_date): r.changes
             for r in change_reports.dimension_changes_rejected(spark, small_dir).collect()}
    depot_tables = {rule.sink_table for rule in rules.values()}
    assert {k: n for k, n in found.items() if k[0] in depot_tables} == expected
