"""Laws the jobs must keep, checked on the landed tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopflow.operators import dimensions as dims
from shopflow.operators import logs, visitors
from shopflow.plans import change_reports as C
from shopflow.plans import log_reports as L
from shopflow.sources import tables


def test_one_new_flag_per_device_and_rows_kept(spark, odd_dir):
    lines = tables.log_lines(spark, odd_dir)
    records = logs.valid_records(lines)
    flagged = logs.correct_new_visitors(records)
    assert flagged.count() == records.count()
    per_mid = flagged.groupBy("mid").agg(F.count_if(F.col("is_new") == "1").alias("n"))
    assert per_mid.where("n <> 1").count() == 0


def test_first_visits_are_daily_visits(spark, odd_dir):
    first = L.first_visits(spark, odd_dir).select("seq")
    daily = L.daily_unique_visitors(spark, odd_dir).select("seq")
    assert first.join(daily, "seq", "left_anti").count() == 0


def test_impression_count_is_sum_of_array_sizes(spark, odd_dir):
    split = L.log_split_backfill(spark, odd_dir).where("topic = 'dwd_display_log'").count()
    sizes = logs.valid_records(tables.log_lines(spark, odd_dir)).agg(F.sum("n_displays")).collect()[0][0]
    assert split == sizes


def test_bounces_of_one_device_ignore_other_devices(spark, mid_dir):
    pages = logs.page_logs(logs.valid_records(tables.log_lines(spark, mid_dir)))
    some = pages.select("mid").distinct().orderBy("mid").limit(5)
    alone = visitors.bounces(pages.join(some, "mid", "left_semi")).select("seq")
    among = visitors.bounces(pages).join(some, "mid", "left_semi").select("seq")
    assert sorted(r.seq for r in alone.collect()) == sorted(r.seq for r in among.collect())


def test_dimension_snapshot_in_seq_ranges(spark, mid_dir):
    routed = C.routed_with_final_rules(spark, mid_dir).where(F.col("sink") == F.lit("dimension"))
    cells = dims.dimension_cells(routed)
    whole = dims.snapshot(cells)
    cut = cells.agg(F.percentile_approx("seq", 0.5)).collect()[0][0]
    first = dims.snapshot_with_seq(cells.where(F.col("seq") <= cut))
    step = dims.snapshot(first.unionByName(cells.where(F.col("seq") > cut)))
    a = sorted(tuple(r) for r in whole.collect())
    b = sorted(tuple(r) for r in step.collect())
    assert a == b
