"""Exactly-once outputs for ``foreachBatch`` writers.

Every output of micro-batch ``N`` goes to a ``batch_id=N`` folder, which replaces what a failed
attempt left, and the batch is then committed by a one-row marker
in the job's ``commits`` table.  A batch replayed after a restart finds its marker
and is skipped; a batch that failed half-way is rewritten whole.  Readers see only
committed batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

COMMITS = "commits"


def path(job_dir: str, name: str) -> str:
    return os.path.join(job_dir, name)


def commits(spark: SparkSession, job_dir: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path(job_dir, COMMITS))
    except AnalysisException:
        return None


def latest(spark: SparkSession, job_dir: str) -> dict | None:
    """The marker of the last committed batch, as stored now (or None)."""
    c = commits(spark, job_dir)
    rows = [] if c is None else c.orderBy(F.desc("batch_id")).limit(1).collect()
    return rows[0].asDict() if rows else None


_LAST: dict[str, dict | None] = {}


def last_commit(spark: SparkSession, job_dir: str) -> dict | None:
    """``latest`` for the process that runs the job: read once, then kept up to date on commit."""
    if job_dir not in _LAST:
        _LAST[job_dir] = latest(spark, job_dir)
    return _LAST[job_dir]


def is_committed(spark: SparkSession, job_dir: str, batch_id: int) -> bool:
    """Batches are numbered and committed in order, so every one up to the last is committed."""
    last = last_commit(spark, job_dir)
    return last is not None and batch_id <= last["batch_id"]


def write(df: DataFrame, job_dir: str, name: str, batch_id: int, fmt: str = "parquet",
          partition_by: tuple[str, ...] = ()) -> None:
    """Write one output of a batch into its ``batch_id`` partition, replacing a failed attempt.

    ``partition_by`` adds partition columns below it, e.g. the target topic.  The whole folder of the
    batch is replaced, so a retry under changed rules leaves no row of the failed attempt.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
        .format(fmt)
        .save(os.path.join(path(job_dir, name), f"batch_id={batch_id}"))
    )


def commit(spark: SparkSession, job_dir: str, batch_id: int, **values) -> None:
    """Record the batch as done, with small state values to carry to the next batch."""
    cols = {"batch_id": batch_id, **values}
    types = {k: "bigint" if isinstance(v, int) or v is None else "string" for k, v in cols.items()}
    spark.range(0, 1, 1, 1).select(*[F.lit(v).cast(types[k]).alias(k) for k, v in cols.items()]).write.mode("append").parquet(path(job_dir, COMMITS))
    _LAST[job_dir] = cols


def read_committed(spark: SparkSession, job_dir: str, name: str, fmt: str = "parquet",
                   schema: str | None = None) -> DataFrame:
    """An output table restricted to committed batches.

    With ``schema`` (which includes ``batch_id`` and any other partition columns) an
    output that has not received a row yet reads as an empty table.
    """
    reader = spark.read.format(fmt)
    try:
        out = (reader.schema(schema) if schema else reader).load(path(job_dir, name))
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    last = latest(spark, job_dir)
    return out.where(F.col("batch_id") <= F.lit(last["batch_id"] if last else -1))
