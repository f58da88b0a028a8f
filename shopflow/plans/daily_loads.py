"""Jobs that add to or replace one day of a stored table: first visits, and facts routed again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow import session
from shopflow.functions import timecols
from shopflow.operators import changes as ch
from shopflow.operators import logs, rules, visitors
from shopflow.plans import change_reports
from shopflow.sources import daily, tables

FIRST_VISITS = "mid string, change string, old_seq bigint, seq bigint, ts bigint, page_id string"
FACTS = "seq bigint, value string, sink_table string"
REPLAY_DATE = dt.date(2024, 3, 6)


def _arrived_on(lines: DataFrame, day: dt.date) -> DataFrame:
    """The lines received on a UTC day; a range, so that the scan skips other days."""
    start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    return lines.where((F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(start + dt.timedelta(days=1))))


def _arrival_days(lines: DataFrame) -> list[dt.date]:
    return sorted(r[0] for r in lines.select(timecols.utc_date_of_timestamp("received_at")).distinct().collect())


def stored_first_visits(spark: SparkSession, store: str, before: dt.date | None = None) -> DataFrame:
    """Each device's first page log among the loads so far, or among those of days before one."""
    rows = daily.read_days(spark, store, FIRST_VISITS, before)
    return rows.groupBy("mid").agg(F.min(F.struct("ts", "seq", "page_id")).alias("_f")).select("mid", "_f.*")


def load_first_visits(lines: DataFrame, store: str, day: dt.date) -> None:
    """Add one day's log lines to the stored first visits; loading a day again gives the same.

    Reads these lines and the store only.  What is written for the day are the devices that are new, or whose
    first visit turned out to be earlier than the stored one.
    """
    parsed = logs.parse_log_lines(lines).where(F.col("reason").isNull())
    found = visitors.earliest(logs.page_logs(parsed), ["mid"], ["page_id"])
    known = stored_first_visits(lines.sparkSession, store, before=day).select(
        "mid", F.col("seq").alias("old_seq"), F.col("ts").alias("_old_ts"))
    changed = found.join(known, "mid", "left").where(
        F.col("old_seq").isNull() | (F.struct("ts", "seq") < F.struct(F.col("_old_ts").alias("ts"), F.col("old_seq").alias("seq"))))
    change = F.when(F.col("old_seq").isNull(), F.lit("new")).otherwise(F.lit("earlier"))
    daily.replace_day(changed.select("mid", change.alias("change"), "old_seq", "seq", "ts", "page_id"), store, day)


def first_visit_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log loaded day by day: every first visit that a load created or replaced."""
    lines, store = tables.read_table(spark, tables_dir, tables.LOG_LINES), session.run_dir(spark, "first_visits")
    for day in _arrival_days(lines):
        load_first_visits(tables.spread(_arrived_on(lines, day)), store, day)
    return daily.read_days(spark, store, FIRST_VISITS).withColumnRenamed("day", "load_date").select(
        "load_date", "mid", "change", "old_seq", "seq", "ts", "page_id")


def replay_facts(lines: DataFrame, rule_set: DataFrame, store: str, day: dt.date) -> None:
    """Route the changes that arrived on one day again, and replace what is stored for that day by the result."""
    routed = ch.keep_sink_columns(rules.match_current(ch.clean_changes(ch.usable_changes(_arrived_on(lines, day))), rule_set))
    facts = change_reports.fact_rows(routed.withColumn("sink", ch.sink_kind())).select(
        "seq", ch.fact_value().alias("value"), "sink_table").distinct()
    daily.replace_day(facts, store, day, "sink_table")


def store_facts(spark: SparkSession, tables_dir: str, store: str) -> None:
    """Store the facts of the whole feed by arrival day and topic, routed by the rules in force at arrival."""
    facts = session.checkpoint(
        change_reports.fact_rows(change_reports.routed_at_arrival(spark, tables_dir))
        .select("seq", ch.fact_value().alias("value"), "sink_table", timecols.utc_date_of_timestamp("received_at").alias("day"))
        .distinct())
    for day in sorted(r[0] for r in facts.select("day").distinct().collect()):
        daily.replace_day(facts.where(F.col("day") == F.lit(day)).drop("day"), store, day, "sink_table")


def archive_day_replay(spark: SparkSession, tables_dir: str, day: dt.date = REPLAY_DATE) -> DataFrame:
    """All stored facts after one day was replayed under the final rules."""
    store = session.run_dir(spark, "facts")
    store_facts(spark, tables_dir, store)
    replay_facts(tables.read_table(spark, tables_dir, tables.CHANGE_LINES), change_reports.final_rules(spark, tables_dir), store, day)
    return daily.read_days(spark, store, FACTS).select(F.col("day").alias("arrival_date"), "seq", "sink_table", "value")
