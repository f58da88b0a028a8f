"""First visits loaded day by day, a replayed archive day, and the fields of payloads, against direct statements."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from shopflow.plans import change_reports, daily_loads, log_reports
from shopflow.sources import daily, tables
from tests.brute_changes import Feed, Num, names, utc_date
from tests.compare import diff, spark_rows


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_loads_end_at_the_first_visits_of_the_whole_log(spark, folder):
    rows = daily_loads.first_visit_loads(spark, folder).collect()
    last, news = {}, defaultdict(int)
    for r in sorted(rows, key=lambda r: r.load_date):
        before = last.get(r.mid)
        assert r.old_seq == (before and before[1]) and (before is None or (r.ts, r.seq) < (before[0], before[1]))
        last[r.mid] = (r.ts, r.seq, r.page_id)
        news[r.mid] += r.change == "new"
    assert last == {r.mid: (r.ts, r.seq, r.page_id) for r in log_reports.first_visits(spark, folder).collect()}
    assert set(news.values()) == {1}


def test_a_load_can_be_repeated_and_never_sees_later_days(spark, small_dir, tmp_path):
    lines, store = tables.read_table(spark, small_dir, tables.LOG_LINES), str(tmp_path / "visits")
    days = [dt.date(2024, 3, 4), dt.date(2024, 3, 5)]
    for day in (*days, days[1]):
        daily_loads.load_first_visits(daily_loads._arrived_on(lines, day), store, day)
    seen = [spark_rows(daily.read_days(spark, store, daily_loads.FIRST_VISITS))]
    for day in days:
        daily_loads.load_first_visits(daily_loads._arrived_on(lines, day), store, day)
    assert spark_rows(daily.read_days(spark, store, daily_loads.FIRST_VISITS)) == seen[0]


def test_a_failed_write_of_a_day_is_not_seen(spark, tmp_path):
    store, day = str(tmp_path / "days"), dt.date(2024, 3, 4)
    rows = spark.createDataFrame([(1,), (2,)], "x int")
    daily.replace_day(rows, store, day)
    with pytest.raises(Exception, match="halfway"):
        daily.replace_day(rows.selectExpr("if(x = 2, raise_error('halfway'), x) as x"), store, day)
    assert sorted(r.x for r in daily.read_days(spark, store, "x int").collect()) == [1, 2]
    daily.replace_day(rows.where("x = 2"), store, day)
    assert [r.x for r in daily.read_days(spark, store, "x int").collect()] == [2]


def test_replay_replaces_one_day(spark, folder):
    feed = Feed(folder)
    by_day = [[f for f in feed.facts(at_arrival) if (utc_date(f["received_at"]) == daily_loads.REPLAY_DATE) != at_arrival]
              for at_arrival in (True, False)]
    want = spark_rows(spark.createDataFrame(
        [(utc_date(f["received_at"]), f["seq"], f["sink_table"], f["value"]) for part in by_day for f in part],
        "arrival_date date, seq long, sink_table string, value string"), ("value",))
    got = spark_rows(daily_loads.archive_day_replay(spark, folder), ("value",))
    assert got == want, diff(got, want)


def _type(value) -> str:
    kinds = ((Num, "number"), (bool, "boolean"), (str, "string"), (list, "array"), (dict, "object"))
    return "null" if value is None else next(name for kind, name in kinds if isinstance(value, kind))


def test_payload_fields_against_rules(spark, folder):
    feed = Feed(folder)
    found, listed = defaultdict(lambda: [0, set()]), set()
    for c in feed.clean():
        for key, value in (c["data"].items() if isinstance(c["data"], dict) else ()):
            entry = found[feed.table_key(c)[0], key]
            entry[0] += 1
            entry[1].add(_type(value))
    for (table, _), rule in feed.rules_at().items():
        listed |= {(table, n) for n in (names(rule["sink_columns"]) or []) + (names(rule["sink_pk"]) if rule["sink_pk"] else ["id"])}
    want = {(k, "unlisted" if k not in listed else "in_use" if k in found else "never_arrives", found[k][0], tuple(sorted(found[k][1])))
            for k in {*found, *listed}}
    rows = change_reports.payload_schema_drift(spark, folder).collect()
    assert {((r.source_table, r.field), r.finding, r.changes, tuple(r.json_types)) for r in rows} == want and len(rows) == len(want)
