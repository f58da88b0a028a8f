"""Change-feed jobs against the plain-Python statement of their rules."""

from __future__ import annotations

from collections import Counter

import pytest

from shopflow.plans import change_reports as C
from tests.brute_changes import Feed, names, utc_date
from tests.compare import _norm, diff, spark_rows


def _rows(rows, json_columns=()):
    return Counter(tuple(_norm(v, i in json_columns) for i, v in enumerate(r)) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd", "sf0.01"])
def case(request, spark):
    import os

    from tests.conftest import data_root

    d = os.path.join(data_root(), request.param)
    return d, Feed(d)


def check(df, expected, json_columns=()):
    idx = [df.columns.index(c) for c in json_columns]
    got = spark_rows(df, json_columns)
    want = _rows(expected, idx)
    got = Counter({tuple(_norm(v, i in idx) for i, v in enumerate(k)): n for k, n in got.items()})
    assert got == want, diff(got, want)


def test_clean_changes_strict(spark, case):
    d, f = case
    exp = [(c["seq"], f.table_key(c)[0], c["operation"]) for c in f.changes if f.passes_strict(c)]
    check(C.clean_changes_strict(spark, d), exp)


def test_current_rules_honor_deletes(spark, case):
    d, f = case
    cols = ["source_table", "operate_type", "sink_type", "sink_table", "sink_columns", "sink_pk", "sink_extend"]
    exp = [tuple(r[c] for c in cols) for r in f.rules_at(honor_deletes=True).values()]
    check(C.current_rules_honor_deletes(spark, d), exp)


def test_change_routing_backfill(spark, case):
    d, f = case
    exp = [(x["sink_table"], x["seq"], x["value"]) for x in f.facts(at_arrival=False)]
    check(C.change_routing_backfill(spark, d), exp, json_columns=("value",))


def test_routed_facts_at_arrival(spark, case):
    d, f = case
    exp = [(x["sink_table"], x["seq"], x["value"]) for x in f.facts(at_arrival=True)]
    check(C.routed_facts(spark, d), exp, json_columns=("value",))


def test_fact_counts_by_topic(spark, case):
    d, f = case
    c = Counter((x["sink_table"], utc_date(x["received_at"])) for x in f.facts(at_arrival=True))
    check(C.fact_counts_by_topic(spark, d), [(k[0], k[1], n) for k, n in c.items()])


def test_unmatched_changes(spark, case):
    d, f = case
    final = f.rules_at()
    c = Counter(f.table_key(x) for x in f.clean() if f.table_key(x) not in final)
    check(C.unmatched_changes(spark, d), [(k[0], k[1], n) for k, n in c.items()])


def test_change_rejects_by_reason(spark, case):
    d, f = case
    c = Counter(r for _, r in f.rejects)
    c["no_data"] += sum(1 for x, _ in f.routed(at_arrival=False) if x["data"] is None)
    check(C.change_rejects_by_reason(spark, d), [(k, n) for k, n in c.items() if n])


def test_change_volume_by_table_day(spark, case):
    d, f = case
    c = Counter((utc_date(x["received_at"]), f.table_key(x)[0], x["type"]) for x in f.changes)
    check(C.change_volume_by_table_day(spark, d), [(*k, n) for k, n in c.items()])


def test_order_latest_status(spark, case):
    from tests.brute_changes import _text

    d, f = case
    last = {}
    for x in f.clean():
        if f.table_key(x)[0] != "order_info" or not isinstance(x["data"], dict) or x["data"].get("id") is None:
            continue
        oid = _text(x["data"]["id"])
        if oid not in last or last[oid][0] < x["seq"]:
            last[oid] = (x["seq"], x["operation"], _text(x["data"].get("order_status")))
    check(C.order_latest_status(spark, d), [(k, *v) for k, v in last.items()])


def test_dimension_schemas(spark, case):
    d, f = case
    rules = [r for r in f.route_rules] + [r for r in f.rule_changes if r["op"] in ("+I", "+U")]
    out = {}
    for r in rules:
        if (r["sink_type"] or "").lower() != "hbase" or not f.rule_ok(r):
            continue
        for c in names(r["sink_columns"]) or []:
            out.setdefault((r["sink_table"], c), False)
        for c in names(r["sink_pk"]) if r["sink_pk"] is not None else ["id"]:
            out[(r["sink_table"], c)] = True
    check(C.dimension_schemas(spark, d), [(*k, v) for k, v in out.items()])


def test_dimension_snapshot(spark, case):
    d, f = case
    check(C.dimension_snapshot(spark, d), f.dimension_state(at_arrival=False, with_prior=False))


def test_dimension_tables(spark, case):
    d, f = case
    check(C.dimension_tables(spark, d), f.dimension_state(at_arrival=True, with_prior=True))


def test_dimension_snapshot_as_of(spark, case):
    d, f = case
    exp = f.dimension_state(at_arrival=True, with_prior=True, before=C.AS_OF)
    check(C.dimension_snapshot_as_of(spark, d), exp)


def test_rules_too_large_to_broadcast_route_alike(spark, small_dir, monkeypatch):
    from shopflow.operators import rules

    want = spark_rows(C.routed_facts(spark, small_dir), ("value",))
    monkeypatch.setattr(rules, "BROADCAST_BYTES", 0)
    got = spark_rows(C.routed_facts(spark, small_dir), ("value",))
    assert got == want, diff(got, want)
