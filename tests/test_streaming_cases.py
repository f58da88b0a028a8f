"""Live jobs on hand-built lines, one micro-batch per published slice.

All lines below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from shopflow import session
from shopflow.sources import topics
from shopflow.streaming import page_topic

T0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def _line(seq, mid, ts, page=True):
    body = {"common": {"mid": mid}, "ts": ts}
    if page:
        body["page"] = {"page_id": f"p{seq}"}
    return (seq, 0, T0 + dt.timedelta(seconds=seq), "c1", json.dumps(body))


def _run(spark, job, batches_of_lines):
    root = session.run_dir(spark, "case-" + job.name)
    topic = os.path.join(root, "topic")
    for lines in batches_of_lines:
        topics.publish(spark.createDataFrame(lines, topics.RAW_LOG_SCHEMA), topic)
        job.run_available(spark, topic, root)
    job.finish(spark, root)
    return root


def test_redelivered_line_counts_once(spark):
    steps = [[_line(1, "a", 1000), _line(2, "b", 2000)], [_line(2, "b", 2000), _line(3, "a", 3000)]]
    root = _run(spark, page_topic.LOG_SPLIT, steps)
    rows = [(r.seq, r.is_new) for r in page_topic.topic_rows(spark, root).collect()]
    assert sorted(rows) == [(1, "1"), (2, "1"), (3, "0")]


RULES = ("source_table string, operate_type string, sink_type string, sink_table string, sink_columns string, "
         "sink_pk string, sink_extend string")


def test_rule_change_applies_to_later_changes(spark):
    from shopflow.streaming import routing

    root = session.run_dir(spark, "case-routing")
    rules_path = os.path.join(root, "route_rules")
    changes_v1 = os.path.join(root, "rule_changes_v1")
    changes_v2 = os.path.join(root, "rule_changes_v2")
    spark.createDataFrame([("t", "insert", "kafka", "topic_a", "id,x", None, None)], RULES).write.parquet(rules_path)
    t1 = T0 + dt.timedelta(hours=1)
    spark.createDataFrame([], "rule_seq bigint, op string, changed_at timestamp, " + RULES).write.parquet(changes_v1)
    spark.createDataFrame([(1, "+U", t1, "t", "insert", "KAFKA", "topic_b", "id", None, None)],
                          "rule_seq bigint, op string, changed_at timestamp, " + RULES).write.parquet(changes_v2)
    topic = os.path.join(root, "topic")
    job, ck = os.path.join(root, "job"), os.path.join(root, "ck")

    def change(seq, at):
        body = {"database": "s", "table": "t", "type": "insert", "data": {"id": seq, "x": 1.50, "y": None}}
        return (seq, 0, at, json.dumps(body).replace("1.5", "1.50"))

    topics.publish(spark.createDataFrame([change(1, T0), change(2, T0)], topics.RAW_CHANGE_SCHEMA), topic)
    routing.run_available(spark, topic, job, ck, routing.RuleSource(rules_path, changes_v1))
    topics.publish(spark.createDataFrame([change(3, t1), change(4, t1 + dt.timedelta(seconds=1))],
                                         topics.RAW_CHANGE_SCHEMA), topic)
    routing.run_available(spark, topic, job, ck, routing.RuleSource(rules_path, changes_v2))
    facts = {r.seq: (r.sink_table, json.loads(r.value)) for r in routing.facts(spark, job).collect()}
    assert facts[1][0] == "topic_a" and facts[2][0] == "topic_a"
    assert facts[3] == ("topic_b", {"id": 3}) and facts[4][0] == "topic_b"
    assert facts[1][1] == {"id": 1, "x": 1.5}
