"""Physical plans: no Python in batch plans, broadcast rule lookups, pruned scans."""

from __future__ import annotations

import inspect
import re

import pytest

from shopflow.plans import change_reports, log_reports, shop_reports
from shopflow.sources import tables

PYTHON_NODES = re.compile(r"PythonUDF|ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonMapIn")


def _queries():
    out = []
    for mod in (log_reports, change_reports, shop_reports):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith(("_", "write_")) or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                out.append(pytest.param(fn, id=name))
    return out


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", _queries())
def test_batch_plans_run_no_python(spark, small_dir, fn):
    plan = _plan(fn(spark, small_dir))
    assert not PYTHON_NODES.search(plan), plan


def test_rule_matching_broadcasts(spark, small_dir):
    for df in (change_reports.change_routing_backfill(spark, small_dir),
               change_reports.routed_facts(spark, small_dir)):
        plan = _plan(df)
        assert "BroadcastHashJoin" in plan or "BroadcastNestedLoopJoin" in plan, plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(log_reports.daily_visitor_counts(spark, small_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all("collector" not in s and "topic_part" not in s for s in schemas), schemas


def test_change_feed_not_shuffled_for_routing(spark, small_dir):
    plan = _plan(change_reports.change_routing_backfill(spark, small_dir))
    # the only shuffles on the change side are the de-duplication on seq (and spreading a small scan)
    keys = re.findall(r"Exchange hashpartitioning\(([^,]+)", plan)
    assert all(k.startswith("seq") or k.startswith("source_table") for k in keys), keys


@pytest.mark.parametrize("name", ["first_visits", "daily_unique_visitors", "daily_new_visitors", "daily_visitor_counts",
                                  "daily_visitors_by_channel", "bounce_rate_by_day", "bounce_rate_by_entry_page"])
def test_visitor_reports_read_the_lines_once(spark, small_dir, name):
    spread = spark.conf.get(tables.PARSE_PARTITIONS)
    spark.conf.set(tables.PARSE_PARTITIONS, "0")
    try:
        plan = _plan(getattr(log_reports, name)(spark, small_dir))
    finally:
        spark.conf.set(tables.PARSE_PARTITIONS, spread)
    assert "Scan ExistingRDD" not in plan and "Join" not in plan  # neither a checkpoint nor a second read
    if "bounce" not in name:
        assert "hashpartitioning(seq" not in plan
