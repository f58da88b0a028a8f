"""The log split with its topics, and the jobs that read the page topic instead of the raw log.

The log split runs in two queries.  ``admit`` takes raw lines, sets late and unusable ones aside, and marks the
earliest record of each device in its batch; only that one can be new.  ``publish`` decides the new-visitor
flag of those per device, and writes launch, page and impression logs as one topic folder each through
Spark's file sink, which delivers every row once.

The page topic also tells how far it is complete (see ``keyed``), so its readers wait exactly as long as
needed and nothing on it is late for them, however long they lag behind or how much they read at a time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

from shopflow import session
from shopflow.functions import timecols
from shopflow.operators import logs, visitors
from shopflow.streaming import admission, batches, decide, keyed
from shopflow.streaming.log_jobs import JobDirs, mark_finished, refuse_if_finished, run_admission

PURCHASE_LIMIT_MS = 1_800_000
ADMITTED = "admitted"
ADMITTED_SCHEMA = ("mid string, seq bigint, ts bigint, has_start boolean, has_page boolean, page_id string, n_displays int, "
                   "body string, candidate boolean, batch_id bigint")
TOPIC_SCHEMA = ("seq bigint, display_pos int, mid string, ts bigint, is_new string, page_id string, value string, "
                "topic string")


def _start(stream: DataFrame, folder: str, checkpoint: str, *partition_by: str) -> StreamingQuery:
    """Begin to write what a stream has for now, each row once."""
    return (stream.writeStream.format("parquet").partitionBy(*partition_by).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start(folder))


class LogSplit:
    """The live log split; ``run_available`` resumes where it stopped, ``finish`` declares the input ended."""

    name = "log_split_job"

    def run_available(self, spark: SparkSession, topic_dir: str, root: str) -> None:
        session.ship_package(spark)
        refuse_if_finished(spark, JobDirs(root))
        run_admission(spark, topic_dir, JobDirs(root), self._route(JobDirs(root)), ("n_displays",))
        self._publish(spark, root)

    def finish(self, spark: SparkSession, root: str) -> None:
        dirs = JobDirs(root)
        mark_finished(spark, dirs)
        last = (batches.last_commit(spark, dirs.admit) or {}).get("batch_id", -1)
        batches.write(self._tick(spark, admission.END_OF_INPUT_TS), dirs.admit, ADMITTED, last + 1_000_000)
        self._publish(spark, root)

    @staticmethod
    def _tick(spark: SparkSession, max_ts: int | None) -> DataFrame:
        """A row of nobody with the largest time in the feed, for the watermark."""
        columns = [f.split() for f in ADMITTED_SCHEMA.split(", ")[:-1]]
        values = {"mid": keyed.NOBODY, "ts": max_ts, "candidate": True}
        return spark.range(0, 1, 1, 1).select(*[F.lit(values.get(name)).cast(kind).alias(name) for name, kind in columns])

    def _route(self, dirs: JobDirs):
        def route(on_time: DataFrame, batch_id: int, job_dir: str, max_ts: int | None) -> None:
            firsts = logs.first_record_seqs(on_time).select(F.col("first_seq").alias("seq"), F.lit(True).alias("_first"))
            marked = on_time.join(firsts, "seq", "left").select(
                "mid", "seq", "ts", "has_start", "has_page", "page_id", "n_displays", "body",
                F.coalesce("_first", F.lit(False)).alias("candidate"))
            batches.write(marked.unionByName(self._tick(on_time.sparkSession, max_ts)), dirs.admit, ADMITTED, batch_id)
        return route

    def _publish(self, spark: SparkSession, root: str) -> None:
        dirs = JobDirs(root)
        admitted = (spark.readStream.schema(ADMITTED_SCHEMA).parquet(batches.path(dirs.admit, ADMITTED))
                    .withColumn("event_time", timecols.timestamp_of_ms("ts")).withWatermark("event_time", decide.WATERMARK_DELAY))
        decided = keyed.in_groups(admitted.where("candidate")).transformWithState(keyed.Flags(), keyed.FLAGGED, "append", "eventTime")
        others = admitted.where("not candidate").withColumn("is_new", F.lit("0")).select(*decided.columns)
        rows = logs.split_topic_rows(decided.union(others))
        with session.live_settings(spark):
            _start(rows, topics_dir(root), dirs.checkpoint("publish"), "topic").awaitTermination()


LOG_SPLIT = LogSplit()


def topics_dir(root: str) -> str:
    return os.path.join(root, "topics")


def topic_rows(spark: SparkSession, root: str) -> DataFrame:
    """All launch, page and impression logs published so far."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(topics_dir(root)).where(F.col("mid") != F.lit(keyed.NOBODY))


def page_stream(spark: SparkSession, root: str) -> DataFrame:
    """The page topic as a stream of ``seq, mid, ts, page_id, is_new, value`` and what its JSON tells; progress is its watermark."""
    rows = spark.readStream.schema(TOPIC_SCHEMA).parquet(topics_dir(root)).where(F.col("topic") == F.lit(logs.PAGE_TOPIC))
    parsed = logs.parse_log_lines(rows.select("seq", "value", F.col("value").alias("body"), F.col("mid").alias("sender"),
                                              F.col("ts").alias("reached")))
    nobody = F.col("sender") == F.lit(keyed.NOBODY)
    return parsed.select(
        "seq", F.col("sender").alias("mid"), "ts", "page_id", F.col("claimed_is_new").alias("is_new"), "value",
        visitors.is_entry().alias("entry"), (~visitors.is_entry()).alias("linked"),
        F.when(nobody, timecols.timestamp_of_ms("reached")).alias("event_time"),
    ).withWatermark("event_time", "0 seconds")


def _follow(spark: SparkSession, root: str, **found: DataFrame) -> None:
    """Publish what readers of the page topic find, each to a topic of its own, resuming where it stopped.

    The readers run side by side, as none of them needs what another one finds.
    """
    running = []
    with session.live_settings(spark):
        try:
            for name, rows in found.items():
                running.append(_start(rows, os.path.join(root, name), os.path.join(root, "checkpoints", name)))
            for query in running:
                query.awaitTermination()
        finally:
            for query in running:
                query.stop()


def _first_visits(spark: SparkSession, root: str) -> DataFrame:
    return keyed.in_groups(page_stream(spark, root)).transformWithState(keyed.FirstVisits(), keyed.FOUND, "append", "eventTime")


def _bounces(spark: SparkSession, root: str) -> DataFrame:
    """A busy device is spread over its time slices."""
    return keyed.in_groups(visitors.with_look_ahead(page_stream(spark, root)), "slice").transformWithState(
        keyed.Bounces(visitors.BOUNCE_SLICE_MS, visitors.BOUNCE_TIMEOUT_MS), keyed.FOUND, "append", "eventTime")


def publish_first_visits(spark: SparkSession, root: str) -> None:
    """Read the page topic on, and publish each device's first page log, as whole records."""
    _follow(spark, root, first_visits=_first_visits(spark, root))


def publish_bounces(spark: SparkSession, root: str) -> None:
    """Read the page topic on, and publish the bounces, as whole records."""
    _follow(spark, root, bounces=_bounces(spark, root))


def publish_found_pages(spark: SparkSession, root: str) -> None:
    """``publish_first_visits`` and ``publish_bounces`` at the same time."""
    _follow(spark, root, first_visits=_first_visits(spark, root), bounces=_bounces(spark, root))


def publish_purchase_paths(spark: SparkSession, root: str) -> None:
    """Read the page topic on, and publish every closed attempt to buy; only the pages of its steps reach the state."""
    steps = page_stream(spark, root).where(F.col("page_id").isin(*keyed.STEPS) | (F.col("mid") == F.lit(keyed.NOBODY)))
    paths = keyed.in_groups(steps.select("seq", "mid", "ts", "page_id", "event_time")).transformWithState(
        keyed.PurchasePaths(PURCHASE_LIMIT_MS), keyed.PATH, "append", "eventTime")
    _follow(spark, root, purchase_paths=paths.withColumn("value", F.to_json(F.struct(*paths.columns))))


def purchase_paths(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(keyed.PATH).parquet(os.path.join(root, "purchase_paths"))


def found_pages(spark: SparkSession, root: str) -> DataFrame:
    """What the two jobs have published: ``result, seq, mid, ts, page_id, is_new``."""
    def read(folder: str, result: str) -> DataFrame:
        rows = spark.read.schema(keyed.FOUND).parquet(os.path.join(root, folder))
        return rows.select(F.lit(result).alias("result"), "seq", "mid", "ts", "page_id", "is_new")

    return read("first_visits", "first_visit").unionByName(read("bounces", "bounce"))
