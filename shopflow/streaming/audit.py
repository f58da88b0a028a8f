"""What a stopped unique-visitor job remembers, read from the state it saved, and whether its output agrees.

Only reads: the job can resume afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.streaming import log_jobs


def visitor_states(spark: SparkSession, root: str) -> DataFrame:
    """``mid, state, seq, ts`` of every device in the saved state: ``known``, or ``pending`` while an earlier page log may still come."""
    def read(variable: str, state: str) -> DataFrame:
        saved = (spark.read.format("statestore").option("stateVarName", variable)
                 .load(log_jobs.JobDirs(root).checkpoint("decide")))
        return saved.select("list_element.*").select(F.inline(F.arrays_zip("mid", "seq", "ts"))).select(
            "mid", F.lit(state).alias("state"), "seq", "ts")

    return read("known", "known").unionByName(read("held", "pending"))


def disagreements(spark: SparkSession, root: str) -> DataFrame:
    """Devices where state and output differ: ``mid, state, state_seq, written_seq``.

    Right is a known device that was written once with the same page log, and a pending one that was not written.
    """
    states = visitor_states(spark, root).select("mid", "state", F.col("seq").alias("state_seq"))
    written = log_jobs.decided(spark, root, f"{log_jobs.VISITOR_SCHEMA}, batch_id bigint").select(
        "mid", F.col("seq").alias("written_seq"))
    should = F.when(F.col("state") == F.lit("known"), F.col("state_seq"))
    return states.join(written, "mid", "full").where(~F.col("written_seq").eqNullSafe(should))
