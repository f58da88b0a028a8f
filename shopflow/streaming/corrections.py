"""Repair of the live daily-visitor table with page views that came too late for the live job.

The right row of a device and day is its earliest page view, so corrections are stored beside the live rows
and the table is the earliest of both: applying a correction again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import logs, visitors
from shopflow.streaming import batches, log_jobs

ROWS = "rows"
VISITOR = "mid string, visit_date date, seq bigint, ts bigint, page_id string"
CORRECTION = "mid string, visit_date date, correction string, live_seq bigint, seq bigint, ts bigint, page_id string"


def _folder(root: str) -> str:
    return batches.path(root, "corrections")


def daily_visitors(spark: SparkSession, root: str) -> DataFrame:
    """The daily-visitor table of the live job in ``root`` with all corrections made so far."""
    columns = ["mid", "visit_date", "seq", "ts", "page_id"]
    live = log_jobs.decided(spark, root, f"{VISITOR}, value string, batch_id bigint").select(*columns)
    late = batches.read_committed(spark, _folder(root), ROWS, schema=f"{CORRECTION}, batch_id bigint").select(*columns)
    return visitors.earliest(live.unionByName(late), ["mid", "visit_date"], ["page_id"])


def right_visitors(lines: DataFrame) -> DataFrame:
    """The daily visitors of all page views in ``lines``.

    A table of lines may come in a single split, however long it is.  Parsing costs far more than a shuffle, so
    all tasks take part in it.
    """
    records = logs.parse_log_lines(lines.repartition("seq")).where(F.col("reason").isNull())
    return visitors.daily_unique_visitors(logs.page_logs(records))


def correct_daily_visitors(spark: SparkSession, root: str, lines: DataFrame) -> DataFrame:
    """Compare the table with all page views in ``lines``, store what differs, and return these corrections.

    ``correction`` is ``added`` for a device and day the table lacked and ``replaced`` where an earlier page view
    was found; ``live_seq`` is the row it replaces.
    """
    right = right_visitors(lines)
    stored = daily_visitors(spark, root).select(
        F.col("mid").alias("_mid"), F.col("visit_date").alias("_date"), F.col("seq").alias("live_seq"))
    same_visitor = (F.col("mid") == F.col("_mid")) & F.col("visit_date").eqNullSafe(F.col("_date"))
    kind = F.when(F.col("live_seq").isNull(), F.lit("added")).otherwise(F.lit("replaced"))
    found = (right.join(stored, same_visitor, "left").where(~F.col("seq").eqNullSafe(F.col("live_seq")))
             .select("mid", "visit_date", kind.alias("correction"), "live_seq", "seq", "ts", "page_id"))
    number = (batches.latest(spark, _folder(root)) or {"batch_id": -1})["batch_id"] + 1
    batches.write(found, _folder(root), ROWS, number)
    batches.commit(spark, _folder(root), number)
    stored_now = batches.read_committed(spark, _folder(root), ROWS, schema=f"{CORRECTION}, batch_id bigint")
    return stored_now.where(F.col("batch_id") == number).drop("batch_id")
