"""Collector landing: publish raw log lines unchanged to the raw topic and archive them.

Both outputs are written by Spark's file sink, which delivers every row once.  Redelivered lines are left out on the
way to the raw topic, and the archive follows that topic, so lines are compared only once.  Nothing is parsed or validated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shopflow import session
from shopflow.functions import timecols
from shopflow.sources import topics

ARCHIVE = "archive"
RAW_TOPIC = "raw_topic"


def run_available(spark: SparkSession, incoming: DataFrame, job_dir: str) -> None:
    """Land everything available on the ``incoming`` stream, resuming from the checkpoints in the job folder."""
    def run(output: DataStreamWriter, name: str) -> None:
        with session.live_settings(spark, settle=False):
            (output.option("checkpointLocation", os.path.join(job_dir, "checkpoints", name)).trigger(availableNow=True)
             .start(os.path.join(job_dir, name)).awaitTermination())

    lines = topics.each_line_once(incoming).select(*topics.RAW_LOG_SCHEMA.fieldNames())
    run(lines.writeStream.format("parquet"), RAW_TOPIC)
    landed = topics.read_stream(spark, os.path.join(job_dir, RAW_TOPIC), topics.RAW_LOG_SCHEMA)
    by_day = landed.select("seq", "body", timecols.utc_date_of_timestamp("received_at").alias("arrival_date"))
    run(by_day.writeStream.format("json").partitionBy("arrival_date"), ARCHIVE)


def archive(spark: SparkSession, job_dir: str) -> DataFrame:
    """The archive: arrival_date, seq, body."""
    return (spark.read.schema("seq bigint, body string, arrival_date date").json(os.path.join(job_dir, ARCHIVE))
            .select("arrival_date", "seq", "body"))
