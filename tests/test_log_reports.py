"""Batch log reports against their DuckDB reference SQL on the landed tables."""

from __future__ import annotations

import pytest

from shopflow.plans import log_reports, oracles
from tests.compare import diff, duck_rows, spark_rows

LOG_QUERIES = [n for n in oracles.sql_names() if hasattr(log_reports, n)]


@pytest.mark.parametrize("name", LOG_QUERIES)
def test_matches_reference_sql_small(spark, small_dir, duck_small, name):
    df = getattr(log_reports, name)(spark, small_dir)
    got = spark_rows(df)
    want = duck_rows(duck_small, oracles.load_sql(name), df.columns)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", LOG_QUERIES)
def test_matches_reference_sql_odd(spark, odd_dir, duck_odd, name):
    df = getattr(log_reports, name)(spark, odd_dir)
    got = spark_rows(df)
    want = duck_rows(duck_odd, oracles.load_sql(name), df.columns)
    assert got == want, diff(got, want)


def test_approx_daily_visitors_within_two_percent(spark, mid_dir):
    exact = {r.visit_date: r.visitors for r in log_reports.daily_visitor_counts(spark, mid_dir).collect()}
    approx = {r.visit_date: r.visitors for r in log_reports.approx_daily_visitor_counts(spark, mid_dir).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.02 * n, (day, approx[day], n)


def test_approx_daily_visitors_independent_of_split(spark, small_dir):
    a = log_reports.approx_daily_visitor_counts(spark, small_dir).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        b = log_reports.approx_daily_visitor_counts(spark, small_dir).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert sorted(a) == sorted(b)


def test_daily_sketches_union_to_range_estimate(spark, mid_dir):
    from pyspark.sql import functions as F

    sketches = log_reports.daily_visitor_sketches(spark, mid_dir)
    est = sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n")).collect()[0].n
    exact = log_reports.first_visits(spark, mid_dir).count()
    assert abs(est - exact) <= 0.03 * exact


def test_dwell_quantiles_rank_error(spark, mid_dir):
    import bisect

    from shopflow.operators import logs
    from shopflow.sources import tables

    got = {r.page_id: r for r in log_reports.approx_page_dwell_quantiles(spark, mid_dir).collect()}
    pages = logs.page_logs(logs.valid_records(tables.log_lines(spark, mid_dir)))
    values = {}
    for r in pages.where("during_time IS NOT NULL").select("page_id", "during_time").collect():
        values.setdefault(r.page_id, []).append(r.during_time)
    assert got.keys() == values.keys()
    for page, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[page].views == n
        for q, v in ((0.5, got[page].p50_ms), (0.9, got[page].p90_ms)):
            lo, hi = bisect.bisect_left(vs, v) + 1, bisect.bisect_right(vs, v)
            assert lo <= hi and lo <= q * n + 0.01 * n and hi >= q * n - 0.01 * n, (page, q, v, lo, hi, n)


@pytest.mark.parametrize("name", LOG_QUERIES)
def test_matches_reference_sql_mid(spark, mid_dir, duck_mid, name):
    df = getattr(log_reports, name)(spark, mid_dir)
    got = spark_rows(df)
    want = duck_rows(duck_mid, oracles.load_sql(name), df.columns)
    assert got == want, diff(got, want)
