"""The live change-routing job and its dimension upserts.

One Structured Streaming query over the change topic; per micro-batch
(``foreachBatch``), each line coming once:

1. lines that are not JSON objects or lack a string ``type`` are quarantined;
2. the cleaning filter keeps usable inserts and updates;
3. the rules are read again, so rule changes apply from the next batch on, and each
   change meets the rule in force at its arrival (an as-of broadcast join);
4. matched changes without ``data`` are quarantined (``no_data``), and so are dimension
   changes that lack a key part (``no_key``);
5. dimension tables are declared on first use (their columns from all their rules);
6. the batch's own dimension cells are appended; readers take the newest value of each
   cell, and ``compact`` merges what has been appended from time to time;
7. facts go to the ``facts`` output, partitioned by target topic.

A replayed batch finds its commit and is skipped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow import session
from shopflow.operators import changes as ch
from shopflow.operators import dimensions as dims
from shopflow.operators import rules
from shopflow.sources import topics
from shopflow.streaming import batches

DIMENSIONS = "dims"
COMPACTED = "compacted"

CELLS_SCHEMA = "dim_table string, key_value string, column_name string, value string, seq bigint, batch_id bigint"
FACTS_SCHEMA = "seq bigint, value string, received_at timestamp, sink_table string, batch_id bigint"
SCHEMAS_SCHEMA = "dim_table string, column_name string, is_key boolean, batch_id bigint"
PROPERTIES_SCHEMA = "dim_table string, extends array<string>, batch_id bigint"
QUARANTINE_SCHEMA = "seq bigint, received_at timestamp, reason string, batch_id bigint"
USER_DIMENSION = "dim_user_info"


@dataclass(frozen=True)
class RuleSource:
    """Where the rules live; read again for every micro-batch."""

    route_rules: str
    rule_changes: str

    def read(self, spark: SparkSession):
        return spark.read.parquet(self.route_rules), spark.read.parquet(self.rule_changes)


def stored_cells(spark: SparkSession, job_dir: str) -> DataFrame:
    """The published dimension cells with their ``seq``: the newest compaction, and what later batches appended."""
    compacted = batches.path(job_dir, COMPACTED)
    upto = (batches.latest(spark, compacted) or {}).get("batch_id", -1)
    base = batches.read_committed(spark, compacted, DIMENSIONS, schema=CELLS_SCHEMA).where(F.col("batch_id") == upto)
    appended = batches.read_committed(spark, job_dir, DIMENSIONS, schema=CELLS_SCHEMA).where(F.col("batch_id") > upto)
    return base.unionByName(appended).drop("batch_id")


def cell_changes(spark: SparkSession, job_dir: str) -> DataFrame:
    """All changes of dimension cells routed so far, with their ``seq``."""
    return spark.read.schema(CELLS_SCHEMA).parquet(batches.path(job_dir, DIMENSIONS)).drop("batch_id")


def compact(spark: SparkSession, job_dir: str) -> None:
    """Merge the dimension cells appended so far into one table, so that reading them stays cheap.

    It changes no result and may run at any time, beside the job too.  Readers of the newest values then skip
    the cells of the merged batches; lookups as of an earlier time still need them.
    """
    compacted = batches.path(job_dir, COMPACTED)
    last, before = batches.latest(spark, job_dir), batches.latest(spark, compacted)
    if last is None or (before and before["batch_id"] >= last["batch_id"]):
        return
    batches.write(dims.snapshot_with_seq(stored_cells(spark, job_dir)), compacted, DIMENSIONS, last["batch_id"])
    batches.commit(spark, compacted, last["batch_id"])


def route_batch(rule_source: RuleSource, job_dir: str):
    """The ``foreachBatch`` function of the routing job."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batches.is_committed(spark, job_dir, batch_id):
            return
        parsed = ch.parse_change_lines(batch).persist()
        try:
            bad = parsed.where(F.col("reason").isNotNull()).select("seq", "received_at", "reason")
            route_rules, rule_changes = rule_source.read(spark)
            intervals = rules.rules_in_force(route_rules, rule_changes)
            clean = ch.clean_changes(parsed.where(F.col("reason").isNull()))
            routed = ch.keep_sink_columns(rules.match_at_arrival(clean, intervals)).withColumn("sink", ch.sink_kind())
            routed = routed.persist()
            no_data = routed.where(~F.col("has_data")).select("seq", "received_at", F.lit("no_data").alias("reason"))
            no_key = dims.rejected_keys(routed.where((F.col("sink") == F.lit("dimension")) & F.col("has_data"))).select(
                "seq", "received_at", F.lit("no_key").alias("reason"))
            batches.write(bad.unionByName(no_data).unionByName(no_key), job_dir, "quarantine", batch_id)
            facts = routed.where((F.col("sink") == F.lit("fact")) & F.col("data").isNotNull()).select(
                "sink_table", "seq", ch.fact_value().alias("value"), "received_at"
            )
            schemas = dims.dimension_schemas(route_rules, rule_changes)
            known = batches.read_committed(spark, job_dir, "dim_schemas", schema=SCHEMAS_SCHEMA)
            new_tables = schemas.join(known.select("dim_table").distinct(), "dim_table", "left_anti")
            # a later rule may add columns to a table that is declared already
            batches.write(schemas.join(known, ["dim_table", "column_name"], "left_anti"), job_dir, "dim_schemas", batch_id)
            props = dims.table_properties(route_rules, rule_changes).join(
                new_tables.select("dim_table").distinct(), "dim_table", "left_semi")
            batches.write(props, job_dir, "dim_properties", batch_id)
            # every change stays, for lookups as of an earlier time; facts come last, when what they may look up is there
            batches.write(dims.dimension_cells(routed.where(F.col("sink") == F.lit("dimension"))), job_dir, DIMENSIONS, batch_id)
            batches.write(facts, job_dir, "facts", batch_id, partition_by=("sink_table",))
            routed.unpersist()
            batches.commit(spark, job_dir, batch_id)
        finally:
            parsed.unpersist()

    return run


def run_available(spark: SparkSession, topic_dir: str, job_dir: str, checkpoint: str, rule_source: RuleSource
                  ) -> None:
    """Route everything published to the change topic so far, resuming from the checkpoint.

    A job folder goes with one checkpoint: its batches are numbered by it.
    """
    stream = topics.each_line_once(topics.read_stream(spark, topic_dir, topics.RAW_CHANGE_SCHEMA))
    with session.live_settings(spark, settle=False):
        (stream.writeStream.foreachBatch(route_batch(rule_source, job_dir)).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start().awaitTermination())


def facts(spark: SparkSession, job_dir: str) -> DataFrame:
    return batches.read_committed(spark, job_dir, "facts", schema=FACTS_SCHEMA).drop("batch_id")


def dimension_tables(spark: SparkSession, job_dir: str, prior: DataFrame | None = None) -> DataFrame:
    """The stored dimension tables in cell form: dim_table, key_value, column_name, value.

    ``prior`` are cells stored before the job began (``dimensions.prior_cells``).
    """
    cells = stored_cells(spark, job_dir)
    return dims.snapshot(cells if prior is None else cells.unionByName(prior))


def dimension_schemas(spark: SparkSession, job_dir: str) -> DataFrame:
    return batches.read_committed(spark, job_dir, "dim_schemas", schema=SCHEMAS_SCHEMA).drop("batch_id")


def dimension_properties(spark: SparkSession, job_dir: str) -> DataFrame:
    """Table-creation suffixes (``sink_extend``) per dimension table, kept as properties only."""
    return batches.read_committed(spark, job_dir, "dim_properties", schema=PROPERTIES_SCHEMA).drop("batch_id")


def quarantine(spark: SparkSession, job_dir: str) -> DataFrame:
    return batches.read_committed(spark, job_dir, "quarantine", schema=QUARANTINE_SCHEMA).drop("batch_id")
