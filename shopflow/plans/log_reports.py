"""Batch jobs and reports over the behaviour-log landing table ``log_lines``.

Every function takes a ``SparkSession`` and the folder holding the landed tables,
and returns a lazy DataFrame.  The shared steps live in ``operators``:
parse and validate -> de-duplicate on ``seq`` -> correct the new-visitor flag ->
split into launch, page and impression rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions import jsonv, timecols
from shopflow.operators import lateness, logs, visitors
from shopflow.sources import tables

LOCAL_OFFSET_MS = 8 * timecols.MS_PER_HOUR


def _delivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records as delivered, redelivered copies included: enough for minima and distinct counts."""
    return logs.parse_log_lines(tables.log_lines(spark, tables_dir)).where(F.col("reason").isNull())


def _delivered_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.page_logs(_delivered(spark, tables_dir))


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.valid_records(tables.log_lines(spark, tables_dir))


def _shared_records(spark: SparkSession, tables_dir: str, *fields: str) -> DataFrame:
    """Narrow valid records (all fields unless some are named) written once, for queries that read them twice."""
    return logs.checkpointed_records(tables.log_lines(spark, tables_dir), fields or logs.NARROW_FIELDS)


def _pages(spark: SparkSession, tables_dir: str, *fields: str) -> DataFrame:
    """Page logs with ``seq`` and the named fields, each ``seq`` once."""
    return logs.dedupe_narrow(_delivered_pages(spark, tables_dir).select("seq", *fields))


# --- the batch form of the behaviour-log job -------------------------------------------------

def log_split_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate raw lines, correct the new-visitor flag and split into the three outputs.

    Columns: topic, seq, display_pos, mid, ts, is_new, page_id.
    """
    return logs.split_rows(logs.correct_new_visitors(_shared_records(
        spark, tables_dir, "seq", "mid", "ts", "page_id", "has_start", "has_page", "n_displays")))


def correct_new_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid record with the corrected flag: '1' on a device's earliest record."""
    return logs.correct_new_visitors(_shared_records(spark, tables_dir, "seq", "mid", "ts")).select("seq", "mid", "ts", "is_new")


def log_rejects_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts of quarantined raw lines by reason (bad_json, no_mid, no_ts)."""
    return (
        logs.rejected_lines(tables.log_lines(spark, tables_dir))
        .groupBy(timecols.utc_date_of_timestamp("received_at").alias("arrival_date"), "reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def claimed_flag_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the flag clients claim compares with the corrected flag."""
    return (
        logs.correct_new_visitors(_shared_records(spark, tables_dir, "seq", "mid", "ts", "claimed_is_new"))
        .groupBy(F.col("claimed_is_new").alias("claimed"), "is_new")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def daily_new_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices seen for the first time, per UTC day of their earliest record."""
    firsts = _delivered(spark, tables_dir).groupBy("mid").agg(F.min("ts").alias("ts"))
    return firsts.groupBy(timecols.day_of_ms("ts").alias("first_date")).agg(F.count(F.lit(1)).alias("new_devices"))


# --- visitors --------------------------------------------------------------------------------

def first_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's first page view ever."""
    return visitors.first_visits(_delivered_pages(spark, tables_dir)).select(
        "mid", "seq", "ts", "page_id", "last_page_id")


def first_visits_by_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where brand-new devices land: first-ever page views counted by page."""
    return first_visits(spark, tables_dir).groupBy("page_id").agg(F.count(F.lit(1)).alias("devices"))


def daily_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's first page view of each UTC day."""
    return visitors.daily_unique_visitors(_delivered_pages(spark, tables_dir)).select(
        "mid", "visit_date", "seq", "ts", "page_id")


def daily_unique_visitors_local(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's first page view of each local day at UTC+08:00."""
    return visitors.daily_unique_visitors(_delivered_pages(spark, tables_dir), LOCAL_OFFSET_MS).select(
        "mid", "visit_date", "seq", "ts", "page_id"
    )


def daily_visitor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct devices with at least one page view, per UTC day.

    ``(day, mid)`` pairs are the only thing shuffled, each at most once per task, so the
    distinct count never gathers one device's lines in one place.
    """
    return (
        visitors.with_visit_date(_delivered_pages(spark, tables_dir))
        .groupBy("visit_date")
        .agg(F.count_distinct("mid").alias("visitors"))
    )


def approx_daily_visitor_counts(spark: SparkSession, tables_dir: str, rsd: float = 0.005) -> DataFrame:
    """Estimated unique visitors per UTC day.

    HyperLogLog++ registers merge by taking maxima, so the estimate of a day does not
    depend on how its page views are split over tasks or ordered; ``rsd`` = 0.5%
    keeps it well inside 2% of the exact count.  For dashboards over long histories,
    ``daily_visitor_sketches`` stores one mergeable sketch per day instead.
    """
    return (
        visitors.with_visit_date(_delivered_pages(spark, tables_dir))
        .groupBy("visit_date")
        .agg(F.approx_count_distinct("mid", rsd).cast("double").alias("visitors"))
    )


def daily_visitor_sketches(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """One HLL sketch of the distinct devices per UTC day, to store and union later.

    ``hll_union_agg`` over any range of stored days, then ``hll_sketch_estimate``,
    gives the distinct devices of the range without rereading the logs.
    """
    return (
        visitors.with_visit_date(_delivered_pages(spark, tables_dir))
        .groupBy("visit_date")
        .agg(F.hll_sketch_agg("mid", lg_k).alias("sketch"))
    )


def daily_visitors_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct devices per UTC day and install channel (``common.ch``)."""
    return (
        visitors.with_visit_date(_delivered_pages(spark, tables_dir))
        .groupBy("visit_date", "channel")
        .agg(F.count_distinct("mid").alias("visitors"))
    )


def hourly_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views and distinct viewers per UTC hour of event time."""
    return (
        _pages(spark, tables_dir, "mid", "ts")
        .groupBy(timecols.timestamp_of_ms(timecols.floor_to("ts", timecols.MS_PER_HOUR)).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("views"), F.count_distinct("mid").alias("visitors"))
    )


def page_views_by_page_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily page views and distinct viewers per page."""
    return (
        _pages(spark, tables_dir, "mid", "ts", "page_id")
        .groupBy(timecols.day_of_ms("ts").alias("view_date"), "page_id")
        .agg(F.count(F.lit(1)).alias("views"), F.count_distinct("mid").alias("visitors"))
    )


def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of (previous page, page) pairs named by page views."""
    return (
        _pages(spark, tables_dir, "last_page_id", "page_id")
        .where(F.col("last_page_id").isNotNull() & (F.col("last_page_id") != F.lit("")))
        .groupBy("last_page_id", "page_id")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def approx_page_dwell_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of ``page.during_time`` per page.

    ``percentile_approx`` keeps a mergeable summary per page, with rank error at most
    ``1/accuracy`` of the page's views.
    """
    q = F.percentile_approx("during_time", [0.5, 0.9], accuracy)
    return (
        _pages(spark, tables_dir, "page_id", "during_time")
        .where(F.col("during_time").isNotNull())
        .groupBy("page_id")
        .agg(F.count(F.lit(1)).alias("views"), q.alias("q"))
        .select("page_id", "views", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms"))
    )


# --- bounces ---------------------------------------------------------------------------------

def bounces(spark: SparkSession, tables_dir: str, timeout_ms: int = visitors.BOUNCE_TIMEOUT_MS) -> DataFrame:
    """Entry page views not followed by a linked page view of the device within the timeout."""
    return visitors.bounces(_pages(spark, tables_dir, "mid", "ts", "page_id", "last_page_id"), timeout_ms)


def bounce_rate_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of entry page views that bounced, per UTC day of the entry."""
    e = visitors.entries_with_outcome(_pages(spark, tables_dir, "mid", "ts", "page_id", "last_page_id"))
    return (
        e.groupBy(timecols.day_of_ms("ts").alias("entry_date"))
        .agg(F.count(F.lit(1)).alias("entries"), F.count_if("bounced").alias("bounced"))
        .withColumn("bounce_rate", F.col("bounced") / F.col("entries"))
    )


def bounce_rate_by_entry_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of entry page views that bounced, per landing page."""
    e = visitors.entries_with_outcome(_pages(spark, tables_dir, "mid", "ts", "page_id", "last_page_id"))
    return (
        e.groupBy("page_id")
        .agg(F.count(F.lit(1)).alias("entries"), F.count_if("bounced").alias("bounced"))
        .withColumn("bounce_rate", F.col("bounced") / F.col("entries"))
    )


# --- launches, impressions, errors -----------------------------------------------------------

def session_page_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordered page path of every device visit, from its entry page to its last."""
    pages = logs.page_logs(_delivered(spark, tables_dir)).select("seq", "mid", "ts", "page_id", "last_page_id")
    return visitors.visits(logs.dedupe_narrow(pages))


def new_device_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the devices first seen on a day come back on each later day."""
    days = visitors.with_visit_date(_delivered_pages(spark, tables_dir)).groupBy("mid").agg(
        F.min("visit_date").alias("first_date"), F.collect_set("visit_date").alias("dates"))
    returns = (
        days.select("first_date", F.explode("dates").alias("date"))
        .groupBy("first_date", F.date_diff("date", "first_date").alias("days_later"))
        .agg(F.count(F.lit(1)).alias("devices"))
    )
    newcomers = F.max(F.when(F.col("days_later") == 0, F.col("devices"))).over(Window.partitionBy("first_date"))
    return returns.withColumn("retention", F.col("devices") / newcomers)


def launches_by_channel_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily app launches by channel and launch entry, with distinct devices."""
    return (
        logs.dedupe_narrow(logs.launch_logs(_delivered(spark, tables_dir)).select("seq", "mid", "ts", "channel", "start_entry"))
        .groupBy(timecols.day_of_ms("ts").alias("launch_date"), "channel", F.col("start_entry").alias("entry"))
        .agg(F.count(F.lit(1)).alias("launches"), F.count_distinct("mid").alias("devices"))
    )


def _impression_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One narrow row per impression: seq, display_pos, mid, ts, item, display_type.

    Elements are exploded and their two fields read before de-duplication, so the
    shuffle on ``(seq, display_pos)`` carries a few short strings instead of whole
    display arrays.  Copies of a line explode into equal rows.
    """
    parsed = logs.parse_log_lines(tables.log_lines(spark, tables_dir)).where(F.col("reason").isNull())
    items = (
        logs.impressions(parsed)
        .select(
            "seq", "display_pos", "mid", "ts",
            jsonv.text("display", "$.item").alias("item"),
            jsonv.text("display", "$.display_type").alias("display_type"),
        )
    )
    return logs.dedupe_narrow(items)


def impressions_by_item_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily impressions per displayed item and display type, with distinct devices."""
    return (
        _impression_items(spark, tables_dir)
        .groupBy(timecols.day_of_ms("ts").alias("view_date"), "item", "display_type")
        .agg(F.count(F.lit(1)).alias("impressions"), F.count_distinct("mid").alias("devices"))
    )


def top_items_by_impressions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most displayed items of each UTC day; ties at the cut are all kept.

    ``rank() <= k`` lets Spark insert a group limit before the shuffle, so each task
    sends at most about ``k`` rows per day.
    """
    counts = (
        _impression_items(spark, tables_dir)
        .where(F.col("item").isNotNull())
        .groupBy(timecols.day_of_ms("ts").alias("view_date"), "item")
        .agg(F.count(F.lit(1)).alias("impressions"))
    )
    w = Window.partitionBy("view_date").orderBy(F.col("impressions").desc())
    return counts.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k).select(
        "view_date", "item", "impressions", F.col("rank").cast("int").alias("rank")
    )


def error_logs_by_code_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily app error records by integer ``err.error_code``, with distinct devices."""
    return (
        logs.dedupe_narrow(_delivered(spark, tables_dir).where(F.col("error_code").isNotNull())
                           .select("seq", "mid", "ts", "error_code"))
        .groupBy(timecols.day_of_ms("ts").alias("error_date"), "error_code")
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("mid").alias("devices"))
    )


def device_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile per device: first and last ``ts``, record, launch, page and impression counts."""
    r = logs.dedupe_narrow(_delivered(spark, tables_dir).select("seq", "mid", "ts", "has_start", "has_page", "n_displays"))
    is_launch = F.col("has_start")
    is_page = ~F.col("has_start") & F.col("has_page")
    return r.groupBy("mid").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(is_launch).alias("launches"),
        F.count_if(is_page).alias("page_views"),
        F.sum(F.col("n_displays").cast("bigint")).alias("impressions"),
        F.count_distinct(timecols.day_of_ms("ts")).alias("active_days"),
    )


# --- delivery and arrival --------------------------------------------------------------------

def arrival_delay_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late records reach the topic (arrival minus event time), per arrival day."""
    r = logs.dedupe_narrow(_delivered(spark, tables_dir).select("seq", "ts", "received_at")).withColumn(
        "delay_ms", timecols.ms_of_timestamp("received_at") - F.col("ts")
    )
    bucket = (
        F.when(F.col("delay_ms") < 0, F.lit("negative"))
        .when(F.col("delay_ms") <= 5_000, F.lit("le_5s"))
        .when(F.col("delay_ms") <= 60_000, F.lit("le_1m"))
        .when(F.col("delay_ms") <= 3_600_000, F.lit("le_1h"))
        .otherwise(F.lit("over_1h"))
    )
    return r.groupBy(timecols.utc_date_of_timestamp("received_at").alias("arrival_date"), bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("records"), F.max("delay_ms").alias("max_delay_ms")
    )


def collector_volume_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines per collector and UTC hour of arrival, with how many were unusable."""
    lines = logs.dedupe_narrow(
        logs.parse_log_lines(tables.log_lines(spark, tables_dir)).select("seq", "collector", "received_at", "reason")
    )
    return lines.groupBy(
        "collector",
        timecols.timestamp_of_ms(
            timecols.floor_to(timecols.ms_of_timestamp("received_at"), timecols.MS_PER_HOUR)
        ).alias("hour_start"),
    ).agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("reason").isNotNull()).alias("invalid"))


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines delivered more than once: seq, deliveries, received_at, valid."""
    parsed = logs.parse_log_lines(tables.log_lines(spark, tables_dir))
    return (
        parsed.groupBy("seq")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("received_at").alias("received_at"),
            F.bool_and(F.col("reason").isNull()).alias("valid"),
        )
        .where(F.col("deliveries") >= 2)
    )


def resent_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records a client sent twice: identical body text under two or more ``seq``.

    Bodies are grouped by their SHA-256 digest together with ``mid`` and ``ts``, so the
    shuffle carries 32 bytes instead of the body; the counts combine map-side.
    """
    r = logs.dedupe_narrow(_delivered(spark, tables_dir).select("seq", "mid", "ts", F.sha2("body", 256).alias("digest")))
    return (
        r.groupBy("digest", "mid", "ts")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("seq").alias("first_seq"))
        .where(F.col("copies") >= 2)
        .select("mid", "ts", "copies", "first_seq")
    )


def late_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the streaming jobs drop as late under the 5 s rule, with how far behind."""
    marked = lateness.mark_late(_shared_records(spark, tables_dir, "seq", "mid", "ts", "received_at"))
    return marked.where(F.col("late")).select(
        "seq", "mid", "ts", "window_end",
        (F.col("prior_max_ts") - F.col("ts")).alias("behind_ms"),
        "received_at",
    )


def earliest_per_window(spark: SparkSession, tables_dir: str, size_ms: int = 5_000) -> DataFrame:
    """The earliest page log per device and tumbling event-time window."""
    return visitors.earliest_per_window(_delivered_pages(spark, tables_dir), size_ms).select(
        "mid", "window_start", "seq", "ts", "page_id"
    )


def order_in_window(spark: SparkSession, tables_dir: str, size_ms: int = 5_000) -> DataFrame:
    """Each valid record's position by event time within its device's tumbling window."""
    return visitors.order_in_window(logs.dedupe_narrow(_delivered(spark, tables_dir).select("seq", "mid", "ts")), size_ms).select(
        "seq", "mid", "ts", "window_start", "position"
    )


# --- batch forms restricted to the records the live jobs accept ---------------------------------

def _on_time_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lateness.on_time(_shared_records(spark, tables_dir))


def log_split_on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The backfill run on records that are not late: what the live log job delivers."""
    return logs.split_rows(logs.correct_new_visitors(_on_time_records(spark, tables_dir)))


def first_visits_on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors.first_visits(logs.page_logs(_on_time_records(spark, tables_dir))).select(
        "mid", "seq", "ts", "page_id")


def daily_unique_visitors_on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors.daily_unique_visitors(logs.page_logs(_on_time_records(spark, tables_dir))).select(
        "mid", "visit_date", "seq", "ts", "page_id")


def daily_visitor_counts_on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        visitors.with_visit_date(logs.page_logs(_on_time_records(spark, tables_dir)))
        .groupBy("visit_date").agg(F.count_distinct("mid").alias("visitors"))
    )


def bounces_on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors.bounces(logs.page_logs(_on_time_records(spark, tables_dir)))


def page_views_per_minute_on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        logs.page_logs(_on_time_records(spark, tables_dir))
        .groupBy(timecols.timestamp_of_ms(timecols.floor_to("ts", timecols.MS_PER_MINUTE)).alias("window_start"),
                 "page_id")
        .agg(F.count(F.lit(1)).alias("views"))
    )


def write_log_split(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Run the backfill and write its outputs: one JSON topic folder per output, and the
    quarantined lines with their reason.

    Launch and page records keep every body field with only ``common.is_new`` replaced;
    impressions are flat.  One pass over the flagged records feeds all three outputs.
    """
    import os

    lines = tables.log_lines(spark, tables_dir)
    flagged = logs.correct_new_visitors(logs.valid_records(lines))
    (logs.split_topic_rows(flagged).select("topic", "value").write.mode("errorifexists")
     .partitionBy("topic").text(os.path.join(out_dir, "topics")))
    (logs.rejected_lines(lines).select("seq", "received_at", "reason", "body").write.mode("errorifexists")
     .json(os.path.join(out_dir, "quarantine")))


def earliest_per_window_on_time(spark: SparkSession, tables_dir: str, size_ms: int = 5_000) -> DataFrame:
    return visitors.earliest_per_window(logs.page_logs(_on_time_records(spark, tables_dir)), size_ms).select(
        "mid", "window_start", "seq", "ts", "page_id")
