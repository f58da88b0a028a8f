"""Tables stored by day, of which one day can be replaced without touching the others.

Every write of a day is a new *run* of it.  Readers see a day's latest published run, and a run is published
by one small row after all its rows are there; so a write that fails halfway is never seen, and nothing is
deleted.  Runs that have been replaced can be dropped by the storage's own retention rules.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_PUBLISHED = "day date, run string, number bigint"


def _published(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(_PUBLISHED).parquet(f"{path}/published")
    except AnalysisException:  # nothing has been written yet
        return spark.createDataFrame([], _PUBLISHED)


def replace_day(rows: DataFrame, path: str, day: dt.date, *partition_by: str) -> None:
    """Store ``rows`` as everything the table holds for ``day``."""
    spark, run = rows.sparkSession, uuid.uuid4().hex
    before = _published(spark, path).where(F.col("day") == F.lit(day)).agg(F.max("number")).first()[0]
    rows.write.partitionBy(*partition_by).parquet(f"{path}/rows/day={day}/run={run}")
    spark.createDataFrame([(day, run, (before or 0) + 1)], _PUBLISHED).coalesce(1).write.mode("append").parquet(f"{path}/published")


def read_days(spark: SparkSession, path: str, schema: str, before: dt.date | None = None) -> DataFrame:
    """The table, with the column ``day``; with ``before``, only earlier days, and no other files are read."""
    latest = _published(spark, path).groupBy("day").agg(F.max_by("run", "number").alias("run"))
    runs = [(r.day, r.run) for r in latest.collect() if before is None or r.day < before]  # one row per day
    if not runs:
        return spark.createDataFrame([], f"{schema}, day date")
    # naming the folders leaves out every other run
    folders = [f"{path}/rows/day={day}/run={run}" for day, run in runs]
    return spark.read.schema(f"{schema}, day date, run string").option("basePath", f"{path}/rows").parquet(*folders).drop("run")
