"""Small hand-built cases that pin the exact rules, including odd rows.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from shopflow.functions import jsonv
from shopflow.operators import changes as ch
from shopflow.operators import dimensions as dims
from shopflow.operators import logs, rules, visitors

T0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def _lines(spark, bodies):
    rows = [(seq, T0 + dt.timedelta(seconds=seq), "c1", b) for seq, b in bodies]
    return spark.createDataFrame(rows, "seq long, received_at timestamp, collector string, body string")


def _log(mid, ts, claimed=None, **sections):
    common = {"mid": mid} if mid is not None else {}
    if claimed is not None:
        common["is_new"] = claimed
    rec = {"common": common, **sections}
    if ts is not None:
        rec["ts"] = ts
    return json.dumps(rec)


def test_flag_and_split(spark):
    bodies = [
        (1, _log("a", 3000, "1", page={"page_id": "p1"}, displays=[{"item": "x"}, {"item": "y"}])),
        (2, _log("a", 1000, "0", start={})),
        (3, _log("a", 1000, None, page={"page_id": "p2"}, displays=[])),
        (4, _log("b", 2000, None, start={"entry": "icon"}, page={"page_id": "p3"}, displays=[{"item": "z"}])),
        (5, _log("c", 2000)),
        (6, _log("c", 9000, None, page={"page_id": "p4"}, displays=[{"ts": 1, "mid": "zz", "page_id": "q"}])),
        (7, _log("d", 2000, None, displays=[{"item": "w"}])),
        (8, json.dumps({"common": {"mid": "e", "odd": 1}, "page": {"page_id": "p5"}, "ts": 2000, "ext": {"k": 1}})),
        (9, _log("", 2000, None, page={"page_id": "p6"})),
        (10, "{bad"),
        (11, None),
        (12, json.dumps({"common": {"mid": 5}, "ts": 1})),
        (13, json.dumps({"common": {"mid": "f"}, "ts": "12a"})),
        (14, json.dumps({"common": {"mid": "g"}, "ts": "4000", "page": None})),
        (15, "[1, 2]"),
        (1, _log("a", 3000, "1", page={"page_id": "p1"}, displays=[{"item": "x"}, {"item": "y"}])),
    ]
    lines = _lines(spark, bodies)
    parsed = logs.parse_log_lines(lines)
    reasons = {r.seq: r.reason for r in logs.dedupe_lines(parsed).select("seq", "reason").collect()}
    assert reasons[9] == "no_mid" and reasons[12] == "no_mid"
    assert reasons[10] == "bad_json" and reasons[11] == "bad_json" and reasons[15] == "bad_json"
    assert reasons[13] == "no_ts" and reasons[14] is None
    flagged = logs.correct_new_visitors(logs.valid_records(lines))
    flags = {r.seq: r.is_new for r in flagged.select("seq", "is_new").collect()}
    assert flags == {1: "0", 2: "1", 3: "0", 4: "1", 5: "1", 6: "0", 7: "1", 8: "1", 14: "1"}
    out = sorted((r.topic, r.seq, r.display_pos, r.page_id) for r in logs.split_rows(flagged).collect())
    assert out == sorted([
        ("dwd_page_log", 1, 0, "p1"), ("dwd_display_log", 1, 1, "p1"), ("dwd_display_log", 1, 2, "p1"),
        ("dwd_start_log", 2, 0, None),
        ("dwd_page_log", 3, 0, "p2"),
        ("dwd_start_log", 4, 0, None), ("dwd_display_log", 4, 1, "p3"),
        ("dwd_page_log", 6, 0, "p4"), ("dwd_display_log", 6, 1, "p4"),
        ("dwd_display_log", 7, 1, None),
        ("dwd_page_log", 8, 0, "p5"),
    ])
    imp = logs.split_topic_rows(flagged).where("seq = 6 AND topic = 'dwd_display_log'").collect()[0]
    v = json.loads(imp.value)
    assert v["ts"] == 9000 and v["mid"] == "c" and v["page_id"] == "p4" and v["is_new"] == "0"
    page = logs.split_topic_rows(flagged).where("seq = 8").collect()[0]
    rec = json.loads(page.value)
    assert rec["ext"] == {"k": 1} and rec["common"]["odd"] == 1 and rec["common"]["is_new"] == "1"


def _pages(spark, rows):
    return spark.createDataFrame(rows, "seq long, mid string, ts long, page_id string, last_page_id string")


def test_day_boundaries(spark):
    pages = _pages(spark, [(1, "m", 1000, "a", None), (2, "m", 86_399_999, "b", None), (3, "m", 86_400_000, "c", None)])
    assert [r.seq for r in visitors.first_visits(pages).collect()] == [1]
    utc = sorted(r.seq for r in visitors.daily_unique_visitors(pages).collect())
    local = sorted(r.seq for r in visitors.daily_unique_visitors(pages, 8 * 3_600_000).collect())
    assert utc == [1, 3] and local == [1, 2]


def test_bounces_by_timeout(spark):
    pages = _pages(spark, [
        (1, "dev_a", 64_000, "cart", None), (2, "dev_a", 71_500, "search", None),
        (3, "dev_b", 130_250, "sale", None), (4, "dev_b", 160_249, "pay", "sale"),
        (5, "dev_c", 5000, "x", ""), (6, "dev_c", 5000, "y", " "),
    ])
    at = {t: sorted(r.seq for r in visitors.bounces(pages, t, slice_ms=60_000).collect())
          for t in (30_000, 29_999, 10_000)}
    assert at[30_000] == [1, 2]
    assert at[29_999] == [1, 2, 3]
    assert at[10_000] == [1, 2, 3]


def _changes(spark, rows):
    bodies = [(i + 1, T0, json.dumps(r) if isinstance(r, dict) else r) for i, r in enumerate(rows)]
    return spark.createDataFrame(bodies, "seq long, received_at timestamp, body string")


def test_change_filter_modes(spark):
    rows = [
        {"database": "s", "table": "t", "type": "insert", "data": {"id": 1234}},
        {"database": "s", "table": "t", "type": "bootstrap-insert", "data": {"id": 1234}},
        {"database": "s", "table": "t", "type": "insert", "data": {"id": 123}},
        {"database": "s", "table": "t", "type": "insert"},
        {"table": "t", "type": "insert", "data": {"id": 1234}},
        {"database": "s", "table": "t", "type": "update", "data": {"id": 1234}},
        {"database": "s", "table": "t", "type": "update", "data": {"id": 123}},
        {"database": "s", "table": "t", "type": "update", "data": {"id": 1, "name": None}},
        {"table": "t", "type": "update", "data": {"id": 1234}},
        {"database": "s", "table": "t", "type": "delete", "data": {"id": 1234}},
        {"database": "s", "table": "t", "type": "bootstrap-start", "data": {"id": 1234}},
        {"database": "s", "table": "t", "data": {"id": 1234}},
        {"database": "s", "table": "t", "type": "INSERT", "data": {"id": 1234}},
        "{bad",
    ]
    usable = ch.usable_changes(_changes(spark, rows))
    default = sorted(r.seq for r in ch.clean_changes(usable).collect())
    strict = sorted(r.seq for r in ch.clean_changes(usable, strict=True).collect())
    assert default == [1, 2, 3, 4, 6, 9]
    assert strict == [1, 2, 6]
    reasons = {r.seq: r.reason for r in ch.parse_change_lines(_changes(spark, rows)).collect()}
    assert reasons[12] == "no_type" and reasons[14] == "bad_json"
    ops = {r.seq: r.operation for r in usable.collect()}
    assert ops[2] == "insert"


RULE = "source_table string, operate_type string, sink_type string, sink_table string, sink_columns string, " \
       "sink_pk string, sink_extend string"


def test_rule_changelog_deletes(spark):
    start = spark.createDataFrame([], RULE)
    t = [T0 + dt.timedelta(hours=h) for h in range(4)]
    changes = spark.createDataFrame([
        (1, "+I", t[0], "k", "insert", "kafka", "t1", "id", None, None),
        (2, "-U", t[1], "k", "insert", "kafka", "t1", "id", None, None),
        (3, "+U", t[1], "k", "insert", "kafka", "t2", "id", None, None),
        (4, "-D", t[2], "k", "insert", "kafka", "t2", "id", None, None),
    ], "rule_seq long, op string, changed_at timestamp, " + RULE)
    kept = rules.current_rules(start, changes, honor_deletes=False).collect()
    assert [r.sink_table for r in kept] == ["t2"]
    assert rules.current_rules(start, changes, honor_deletes=True).count() == 0
    timeline = sorted((r.sink_table, r.valid_from, r.valid_to) for r in rules.rule_timeline(start, changes).collect())
    naive = [x.replace(tzinfo=None) for x in t]
    assert timeline == [("t1", naive[0], naive[1]), ("t2", naive[1], naive[2])]
    at = rules.rules_in_force(start, changes)
    probe = spark.createDataFrame([(1, "k", "insert", t[0] + dt.timedelta(minutes=30)),
                                   (2, "k", "insert", t[3])], "seq long, source_table string, operation string, "
                                                              "received_at timestamp")
    matched = {r.seq: r.sink_table for r in rules.match_at_arrival(probe, at).collect()}
    assert matched == {1: "t1", 2: "t2"}


def test_dimension_upserts_keep_unlisted_columns(spark):
    rows = [
        (1, {"id": 1, "name": "x", "status": "A"}, "id,name,status"),
        (2, {"id": 1, "name": "y", "status": "B"}, "id, status"),
        (3, {"id": 1, "name": "z"}, "id,status,"),
        (4, {"name": "no key"}, "id,name"),
        (5, {"id": 2, "price": 10.50}, "id,price"),
    ]
    df = spark.createDataFrame(
        [(s, json.dumps({"data": d}).replace("10.5", "10.50"), "dim_t", cols, None) for s, d, cols in rows],
        "seq long, body string, sink_table string, sink_columns string, sink_pk string",
    ).withColumn("data", jsonv.as_map(jsonv.parse(jsonv.keep_numbers("body")), "$.data"))
    cells = {(r.key_value, r.column_name): r.value for r in dims.snapshot(dims.dimension_cells(df)).collect()}
    assert cells[("1", "id")] == "1" and cells[("1", "name")] == "x" and cells[("1", "status")] is None
    assert cells[("2", "price")] == "10.50"
    assert all(k != "no key" for k, _ in cells)
    assert dims.rejected_keys(df).count() == 1
