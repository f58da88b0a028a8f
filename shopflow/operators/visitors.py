"""Visitor logic on page logs: first visits, daily visitors, bounces, per-window picks.

All "first record" picks are one aggregation: the least ``(ts, seq, ...)`` per key, combined
map-side, with the columns a caller needs inside the compared value.  Redelivered copies
of a line do not change it, so nothing has to be de-duplicated first.  No window is partitioned
by device alone, so a device that sends a third of all lines does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow import session
from shopflow.functions import timecols
from shopflow.operators import ordered

BOUNCE_TIMEOUT_MS = 30_000
# page logs are cut into event-time slices of this size for the bounce look-ahead;
# each slice also receives the first ``timeout`` of the next slice
BOUNCE_SLICE_MS = 120_000


def earliest(records: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """The earliest record by ``(ts, seq)`` of each key: the keys, ``ts``, ``seq`` and ``columns``."""
    return records.groupBy(*keys).agg(F.min(F.struct("ts", "seq", *columns)).alias("_first")).select(*keys, "_first.*")


def first_visits(pages: DataFrame) -> DataFrame:
    """Each device's first page log ever, by ``(ts, seq)``."""
    return earliest(pages, ["mid"], ["page_id", "last_page_id"])


def with_visit_date(pages: DataFrame, offset_ms: int = 0) -> DataFrame:
    return pages.withColumn("visit_date", timecols.day_of_ms("ts", offset_ms))


def daily_unique_visitors(pages: DataFrame, offset_ms: int = 0) -> DataFrame:
    """Each device's first page log of each calendar day at a fixed UTC offset."""
    return earliest(with_visit_date(pages, offset_ms), ["mid", "visit_date"], ["page_id"])


def is_entry(last_page_id: str = "last_page_id"):
    """An entry page view names no predecessor: absent, null or exactly ''."""
    c = F.col(last_page_id)
    return c.isNull() | (c == F.lit(""))


def with_look_ahead(pages: DataFrame, timeout_ms: int = BOUNCE_TIMEOUT_MS, slice_ms: int = BOUNCE_SLICE_MS) -> DataFrame:
    """Each row in its own time slice, and a ``copy`` in the slice before if it may follow a row of that one in time."""
    if slice_ms < timeout_ms:
        raise ValueError("slice_ms must be at least timeout_ms")
    number = F.floor(F.col("ts") / F.lit(slice_ms))
    own = F.struct(number.alias("slice"), F.lit(False).alias("copy"))
    ahead = F.struct((number - 1).alias("slice"), F.lit(True).alias("copy"))
    early = F.pmod(F.col("ts"), F.lit(slice_ms)) < F.lit(timeout_ms)
    return pages.select("*", F.explode(F.when(early, F.array(own, ahead)).otherwise(F.array(own))).alias("_p")).select(
        "*", "_p.slice", "_p.copy").drop("_p")


def bounces(pages: DataFrame, timeout_ms: int = BOUNCE_TIMEOUT_MS, slice_ms: int = BOUNCE_SLICE_MS) -> DataFrame:
    """Entry page views that no linked page view of the same device follows in time."""
    return entries_with_outcome(pages, timeout_ms, slice_ms).where("bounced").drop("bounced")


def entries_with_outcome(pages: DataFrame, timeout_ms: int = BOUNCE_TIMEOUT_MS,
                         slice_ms: int = BOUNCE_SLICE_MS) -> DataFrame:
    """All entry page views with a ``bounced`` flag (seq, mid, ts, page_id, bounced); ``pages`` holds each seq once.

    An entry is a bounce unless the device's next page log by ``(ts, seq)`` has a
    non-empty ``last_page_id`` and a ``ts`` less than ``timeout_ms`` after the entry.

    The "next page log" is found with ``lead`` over (device, event-time slice).
    Only a successor less than ``timeout_ms`` away matters, so each slice also gets a
    copy of the next slice's first ``timeout_ms`` of page logs.  A device's rows are
    thus spread over many window partitions of bounded size.
    """
    placed = with_look_ahead(pages.select(
        "seq", "mid", "ts", "page_id", is_entry().alias("entry"), (~is_entry()).alias("linked")), timeout_ms, slice_ms)
    w = Window.partitionBy("mid", "slice").orderBy("ts", "seq")
    nxt = placed.select(
        "*",
        F.lead("ts").over(w).alias("next_ts"),
        F.lead("linked").over(w).alias("next_linked"),
    )
    kept = (F.col("next_ts").isNotNull() & F.col("next_linked") & (F.col("next_ts") - F.col("ts") < F.lit(timeout_ms)))
    return nxt.where(~F.col("copy") & F.col("entry")).select(
        "seq", "mid", "ts", "page_id", (~F.coalesce(kept, F.lit(False))).alias("bounced"))


def visits(pages: DataFrame, slice_ms: int = BOUNCE_SLICE_MS) -> DataFrame:
    """Page logs grouped into visits: entry_seq, mid, entry_ts, exit_ts, pages and path.

    A visit starts at a device's first page log and at every entry page view, and no time limit ends it.
    The entry a page log belongs to is looked up slice by slice, so no task sorts all of a
    device's page logs; a visit's own path is held whole.  ``pages`` holds each ``seq`` once.
    """
    sliced = session.checkpoint(pages.select(
        "mid", "seq", "ts", "page_id", F.floor(F.col("ts") / F.lit(slice_ms)).alias("_slice"),
        F.when(is_entry(), F.struct("ts", "seq")).alias("_entry")))
    found = ordered.with_previous(sliced, ["mid"], "_slice", ["ts", "seq"], F.col("_entry"), "_open")
    path = F.array_sort(F.collect_list(F.struct("ts", "seq", "page_id")))
    return (
        found.groupBy("mid", F.coalesce("_entry", "_open").alias("_visit")).agg(path.alias("_path"))
        .select(F.col("_path")[0]["seq"].alias("entry_seq"), "mid", F.col("_path")[0]["ts"].alias("entry_ts"),
                F.element_at("_path", -1)["ts"].alias("exit_ts"), F.size("_path").cast("bigint").alias("pages"),
                F.transform("_path", lambda p: p["page_id"]).alias("path"))
    )


def earliest_per_window(records: DataFrame, size_ms: int) -> DataFrame:
    """The earliest record by ``(ts, seq)`` per device and tumbling event-time window."""
    return earliest(records.withColumn("window_start", timecols.floor_to("ts", size_ms)), ["mid", "window_start"], ["page_id"])


def order_in_window(records: DataFrame, size_ms: int) -> DataFrame:
    """Each record's 1-based position by ``(ts, seq)`` within its device's tumbling window.

    The window partition is (device, window), bounded by what one device sends in
    ``size_ms``.
    """
    windowed = records.withColumn("window_start", timecols.floor_to("ts", size_ms))
    w = Window.partitionBy("mid", "window_start").orderBy("ts", "seq")
    return windowed.withColumn("position", F.row_number().over(w))
