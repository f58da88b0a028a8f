"""What live queries cost for each micro-batch, whatever its size."""

from __future__ import annotations

import os

from shopflow import session
from shopflow.sources import topics
from shopflow.streaming import collect, corrections, page_topic


def test_live_queries_keep_state_for_each_core_only(spark):
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    try:
        spark.conf.set(name, "200")
        with session.live_settings(spark):
            assert int(spark.conf.get(name)) == max(spark.sparkContext.defaultParallelism, session.LEAST_LIVE_PARTITIONS)
        assert spark.conf.get(name) == "200"
        spark.conf.set(name, "3")
        with session.live_settings(spark):
            assert spark.conf.get(name) == "3"
    finally:
        spark.conf.set(name, before)


def test_archive_follows_the_raw_topic(spark, tmp_path):
    lines = spark.range(6).selectExpr("id % 4 AS seq", "0 AS topic_part", "timestamp'2024-03-04 05:06:07' AS received_at",
                                      "'c' AS collector", "concat('line ', id % 4) AS body")
    for _ in range(2):
        topics.publish(lines, str(tmp_path / "in"))
        collect.run_available(spark, topics.read_stream(spark, str(tmp_path / "in"), topics.RAW_LOG_SCHEMA), str(tmp_path / "job"))
    assert sorted(r.body for r in collect.archive(spark, str(tmp_path / "job")).collect()) == [f"line {i}" for i in range(4)]
    assert not (tmp_path / "job" / "checkpoints" / "archive" / "state").exists()  # redelivery is settled once, before the topic


class _Memory:
    """Stands in for Spark's state of one group: keeps what is saved and counts the messages."""

    def __init__(self):
        self.messages, self.states, self.reached = 0, {}, 0

    def getListState(self, name, schema):
        memory, packets = self, self.states.setdefault(name, [])

        class State:
            def get(self):
                memory.messages += 1
                return iter(list(packets))

            def appendValue(self, packet):
                memory.messages += 1
                packets.append(packet)

            def clear(self):
                memory.messages += 1
                packets.clear()

        return State()

    def registerTimer(self, at):
        self.messages += 1

    def getCurrentWatermarkInMs(self):
        return self.reached


def _messages_and_rows(processor, rows):
    memory = _Memory()
    processor.init(memory)
    found = list(processor.handleInputRows((1,), iter(rows), memory))
    memory.reached = 10_000_000
    found += processor.handleExpiredTimer((1,), memory, None)
    return memory.messages, found


def test_readers_of_the_page_topic_run_side_by_side(spark, monkeypatch):
    running, waited = [], []

    class Query:
        def awaitTermination(self):
            waited.append(len(running))

        def stop(self):
            pass

    def start(rows, folder, checkpoint):
        running.append((rows, folder, checkpoint))
        return Query()

    monkeypatch.setattr(page_topic, "_start", start)
    monkeypatch.setattr(page_topic, "_first_visits", lambda *_: "first visits")
    monkeypatch.setattr(page_topic, "_bounces", lambda *_: "bounces")
    page_topic.publish_found_pages(spark, "job")
    assert running == [("first visits", "job/first_visits", "job/checkpoints/first_visits"), ("bounces", "job/bounces", "job/checkpoints/bounces")]
    assert waited == [2, 2]


def test_corrections_share_the_parsing_of_a_single_split(spark):
    lines = spark.createDataFrame([(1, '{"common":{"mid":"a"},"page":{},"ts":1000}')], "seq bigint, body string").coalesce(1)
    right = corrections.right_visitors(lines)
    assert [(r.mid, r.seq) for r in right.collect()] == [("a", 1)]
    below_parsing = corrections.right_visitors(lines)._jdf.queryExecution().executedPlan().toString().split("Generate explode")[-1]
    assert "Exchange hashpartitioning(seq" in below_parsing
