"""Legal but unusual input: text after a JSON value, clashing keys, times outside the calendar, several topic partitions.

All rows are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from shopflow.functions import jsonv, timecols
from shopflow.operators import changes, dimensions, logs
from shopflow.streaming import batches


@pytest.mark.parametrize(("body", "good"), [
    ('{"a":1}', True), (' {"a":[1,2]} ', True), ('{"a":1} tail', False), ('{"a":1}{"b":2}', False),
    ('{"a":1},0', False), ('{"a":1},0]', False), ('{"a":1},0] tail', False), ("", False), (None, False), ('{"a":', False)])
def test_a_body_is_one_json_value(spark, body, good):
    parsed = spark.createDataFrame([(body,)], "body string").select(jsonv.parse("body").alias("v"))
    assert parsed.filter("v is not null").count() == good


def test_numbers_keep_the_digits_they_came_with(spark):
    body = ('{"type":"update","database":"s","table":"t","data":{"spec":{"price":1.0,"text":"a \\\\\\" 2.50 "},"price":2.50,'
            '"big":123456789012345678901,"n":-7,"e":1E+3,"list":[0.10,"0.20"],"none":null}}')
    short = '{"type":"update","data":{"x":%s}}'
    lines = spark.createDataFrame(
        [(1, body), (2, short % "10.50"), (3, short % "10.5"), (4, short % "010.50"), (5, '{"type":1.50}')], "seq long, body string")
    found = {r.seq: r for r in changes.parse_change_lines(lines).withColumn("value", changes.fact_value("data")).withColumn(
        "price", dimensions.cell_text(F.col("data")["price"])).collect()}
    assert found[1].price == "2.50"
    kept = json.loads(found[1].value, parse_float=str, parse_int=str)
    assert kept == {"spec": {"price": "1.0", "text": 'a \\" 2.50 '}, "price": "2.50", "big": "123456789012345678901", "n": "-7",
                    "e": "1E+3", "list": ["0.10", "0.20"]}
    assert [found[i].data_length for i in (2, 3)] == [11, 10]
    assert [found[i].reason for i in (1, 4, 5)] == [None, "bad_json", "no_type"]


def test_long_bodies_with_many_numbers_parse(spark):
    body = json.dumps({"type": "insert", "data": {"x": [i + 0.5 for i in range(100_000)], "s": "1.5 \\" * 100_000}})
    row = changes.parse_change_lines(spark.createDataFrame([(1, body)], "seq long, body string")).select("reason", "data_length").first()
    assert row.reason is None and row.data_length > 1_000_000


def test_times_outside_the_calendar_have_no_date(spark):
    df = spark.createDataFrame([(1_709_510_400_000,), (1_709_510_400_000_000_000,), (-(2**63),)], "ts long")
    rows = df.select(timecols.day_of_ms("ts").cast("string").alias("d"), timecols.timestamp_of_ms("ts").isNull().alias("n")).collect()
    assert [tuple(r) for r in rows] == [("2024-03-04", False), (None, True), (None, True)]


def test_impressions_survive_clashing_keys_and_null_elements(spark):
    body = json.dumps({"common": {"mid": "m", "ts": 5}, "page": {"page_id": "p"}, "displays": [{"item": "1", "ts": 9}, None], "ts": 7})
    df = spark.createDataFrame([(body, "0")], "body string, is_new string")
    found = [json.loads(text) for text in logs.with_topic_values(df).select("values.shown").first()[0]]
    own = {"ts": 7, "mid": "m", "is_new": "0", "page_id": "p"}
    assert found == [{"item": "1", **own}, own]


def test_records_keep_everything_but_the_flag(spark):
    def body(claim):
        return {"common": {"mid": "m", "is_new": claim}, "page": {"page_id": "p", "is_new": "x"}, "displays": [{}, {"item": {"a": 1}}], "ts": 7}

    claims = ["1", "0", 1, None]
    df = spark.createDataFrame([(i, json.dumps(body(claim)), "1") for i, claim in enumerate(claims)], "seq long, body string, is_new string")
    own = {"ts": 7, "mid": "m", "is_new": "1", "page_id": "p"}
    for row in logs.with_topic_values(df).select("values.*").collect():
        assert json.loads(row.record) == body("1")
        assert [json.loads(text) for text in row.shown] == [own, {"item": {"a": 1}, **own}]


def test_a_retry_replaces_the_whole_batch(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "seq long, topic string")
    batches.write(rows, str(tmp_path), "facts", 4, partition_by=("topic",))
    batches.write(rows.withColumn("topic", F.lit("c")), str(tmp_path), "facts", 4, partition_by=("topic",))
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_path}/facts").select("seq", "topic", "batch_id").collect()} == {
        (1, "c", 4), (2, "c", 4)}
