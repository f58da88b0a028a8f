"""Writers: topic folders per output, JSON values that parse, console sink."""

from __future__ import annotations

import json
import os
import tempfile

from shopflow.plans import change_reports, log_reports
from shopflow.sources import topics


def test_write_log_split_folders(spark, small_dir):
    out = tempfile.mkdtemp(prefix="split-")
    log_reports.write_log_split(spark, small_dir, out)
    names = sorted(os.listdir(os.path.join(out, "topics")))
    assert [n for n in names if n.startswith("topic=")] == [
        "topic=dwd_display_log", "topic=dwd_page_log", "topic=dwd_start_log"]
    text = spark.read.text(os.path.join(out, "topics", "topic=dwd_page_log")).limit(5).collect()
    for row in text:
        rec = json.loads(row.value)
        assert rec["common"]["is_new"] in ("0", "1")
        assert "page" in rec and "start" not in rec


def test_write_facts_by_topic(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="facts-"), "facts")
    change_reports.write_facts(change_reports.change_routing_backfill(spark, small_dir), out)
    dirs = [n for n in os.listdir(out) if n.startswith("sink_table=")]
    assert dirs and all(n.split("=", 1)[1].startswith("dwd_") for n in dirs)


def test_console_sink_runs(spark):
    ck = tempfile.mkdtemp(prefix="console-")
    rows = spark.readStream.format("rate").option("rowsPerSecond", "5").load()
    q = topics.write_console(rows, ck, num_rows=2)
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    assert q.exception() is None


def test_topic_value_is_json(spark):
    df = spark.createDataFrame([(1, "a", None)], "seq long, mid string, page_id string")
    row = topics.to_topic_value(df, key="mid").collect()[0]
    assert row.key == "a" and json.loads(row.value) == {"seq": 1, "mid": "a"}


def test_write_log_split_quarantine(spark, odd_dir):
    from shopflow.operators import logs
    from shopflow.sources import tables

    out = tempfile.mkdtemp(prefix="split-odd-")
    log_reports.write_log_split(spark, odd_dir, out)
    q = spark.read.json(os.path.join(out, "quarantine"))
    reasons = {r.reason for r in q.select("reason").distinct().collect()}
    assert reasons <= {"bad_json", "no_mid", "no_ts"}
    assert q.count() == q.select("seq").distinct().count()
    assert q.count() == logs.rejected_lines(tables.log_lines(spark, odd_dir)).count()
