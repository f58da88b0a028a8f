"""Batch jobs and reports over the database change feed and its routing rules.

Tables: ``change_lines`` (raw change topic), ``route_rules`` (rules at the start),
``rule_changes`` (the rules' changelog) and ``dim_user_prior`` (the stored user
dimension before the feed).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions import jsonv, lists, timecols
from shopflow.operators import changes as ch
from shopflow.operators import dimensions as dims
from shopflow.operators import rules
from shopflow.sources import tables

USER_DIMENSION = "dim_user_info"
AS_OF = dt.datetime(2024, 3, 7, tzinfo=dt.timezone.utc)


def _usable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ch.usable_changes(tables.change_lines(spark, tables_dir))


def _clean(spark: SparkSession, tables_dir: str, before: dt.datetime | None = None) -> DataFrame:
    """Changes that pass the default filter; with ``before``, those received before that instant."""
    lines = tables.read_table(spark, tables_dir, tables.CHANGE_LINES)
    if before is not None:
        lines = lines.where(F.col("received_at") < F.lit(before))
    return ch.clean_changes(ch.usable_changes(tables.spread(lines)))


def _rules(spark: SparkSession, tables_dir: str):
    return tables.route_rules(spark, tables_dir), tables.rule_changes(spark, tables_dir)


def final_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules after the whole changelog, retractions ignored (as routing applies them)."""
    return rules.current_rules(*_rules(spark, tables_dir), honor_deletes=False)


def routed_with_final_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean changes matched to the final rules, with ``kept`` payload and ``sink`` kind."""
    m = rules.match_current(_clean(spark, tables_dir), final_rules(spark, tables_dir))
    return ch.keep_sink_columns(m).withColumn("sink", ch.sink_kind())


def routed_at_arrival(spark: SparkSession, tables_dir: str, before: dt.datetime | None = None) -> DataFrame:
    """Clean changes matched to the rule in force when each arrived."""
    intervals = rules.rules_in_force(*_rules(spark, tables_dir))
    m = rules.match_at_arrival(_clean(spark, tables_dir, before), intervals)
    return ch.keep_sink_columns(m).withColumn("sink", ch.sink_kind())


def fact_rows(routed: DataFrame) -> DataFrame:
    return routed.where((F.col("sink") == F.lit("fact")) & F.col("has_data") & F.col("data").isNotNull())


def _facts(routed: DataFrame) -> DataFrame:
    return fact_rows(routed).select("sink_table", "seq", ch.fact_value().alias("value")).distinct()


# --- rules -----------------------------------------------------------------------------------

def current_rules_honor_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules in force after all rule changes when deletions are honoured."""
    return rules.current_rules(*_rules(spark, tables_dir), honor_deletes=True)


def rule_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every rule with when it took and lost effect."""
    return rules.rule_timeline(*_rules(spark, tables_dir), honor_deletes=True).select(
        "source_table", "operate_type", "sink_type", "sink_table", "sink_columns", "valid_from", "valid_to"
    )


# --- cleaning and volumes --------------------------------------------------------------------

def clean_changes_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes passing the strict filter: seq, source_table, operation."""
    return ch.clean_changes(_usable(spark, tables_dir), strict=True).select(
        "seq", "source_table", "operation").distinct()


def change_volume_by_table_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming changes per arrival day, source table and change type, before filtering."""
    return (
        _usable(spark, tables_dir)
        .select("seq", timecols.utc_date_of_timestamp("received_at").alias("change_date"), "source_table",
                F.col("type").alias("change_type"))
        .distinct()
        .groupBy("change_date", "source_table", "change_type")
        .agg(F.count(F.lit(1)).alias("changes"))
    )


def order_latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current status of each order from its latest clean change."""
    orders = (
        _clean(spark, tables_dir)
        .where(F.col("source_table") == F.lit("order_info"))
        .select(
            "seq", "operation",
            dims.cell_text(F.col("data")["id"]).alias("order_id"),
            dims.cell_text(F.col("data")["order_status"]).alias("order_status"),
        )
        .where(F.col("order_id").isNotNull())
    )
    return orders.groupBy("order_id").agg(
        F.max("seq").alias("last_seq"),
        F.max_by(F.struct("operation", "order_status"), "seq").alias("s"),
    ).select("order_id", "last_seq", "s.operation", "s.order_status")


def change_rejects_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined changes by reason: bad_json, no_type, and matched changes without data."""
    parsed = ch.parse_change_lines(tables.change_lines(spark, tables_dir))
    unusable = parsed.where(F.col("reason").isNotNull()).select("seq", "reason")
    no_data = (
        rules.match_current(_clean(spark, tables_dir), final_rules(spark, tables_dir), "left_semi")
        .where(~F.col("has_data"))
        .select("seq", F.lit("no_data").alias("reason"))
    )
    return unusable.unionByName(no_data).distinct().groupBy("reason").agg(F.count(F.lit(1)).alias("changes"))


def unmatched_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean changes no final rule matches, per (source_table, operation)."""
    return (
        rules.match_current(_clean(spark, tables_dir), final_rules(spark, tables_dir), "left_anti")
        .select("seq", "source_table", "operation")
        .distinct()
        .groupBy("source_table", "operation")
        .agg(F.count(F.lit(1)).alias("changes"))
    )


# --- routing ---------------------------------------------------------------------------------

def change_routing_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-route the whole change history with the final rule set: fact rows."""
    return _facts(routed_with_final_rules(spark, tables_dir))


def routed_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows of the routing job (rules in force at arrival): sink_table, seq, value."""
    return _facts(routed_at_arrival(spark, tables_dir))


def fact_counts_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily routed facts per target topic (rules in force at arrival)."""
    return (
        fact_rows(routed_at_arrival(spark, tables_dir))
        .select("sink_table", "seq", timecols.utc_date_of_timestamp("received_at").alias("fact_date"))
        .distinct()
        .groupBy("sink_table", "fact_date")
        .agg(F.count(F.lit(1)).alias("facts"))
    )


# --- dimensions ------------------------------------------------------------------------------

def dimension_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns and keys of each dimension table, from all its rules."""
    return dims.dimension_schemas(*_rules(spark, tables_dir))


def _dimension_rows(routed: DataFrame) -> DataFrame:
    return routed.where(F.col("sink") == F.lit("dimension"))


def dimension_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension tables rebuilt from the change history alone (final rules, empty start)."""
    cells = dims.dimension_cells(_dimension_rows(routed_with_final_rules(spark, tables_dir)))
    return dims.snapshot(cells)


def dimension_tables(spark: SparkSession, tables_dir: str, before=None) -> DataFrame:
    """Stored dimension tables after all routed changes (rules at arrival).

    ``dim_user_info`` starts from ``dim_user_prior``; with ``before`` set, only
    changes received before that instant are applied.
    """
    routed = _dimension_rows(routed_at_arrival(spark, tables_dir, before))
    cells = dims.dimension_cells(routed).unionByName(
        dims.prior_cells(tables.dim_user_prior(spark, tables_dir), USER_DIMENSION)
    )
    return dims.snapshot(cells)


def dimension_snapshot_as_of(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Dimension tables as they stood at ``as_of`` (2024-03-07 00:00 UTC by default)."""
    return dimension_tables(spark, tables_dir, before=as_of)


def dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value each dimension cell has held, with when it took and lost effect."""
    changes = dims.dimension_cells(_dimension_rows(routed_at_arrival(spark, tables_dir)), "received_at")
    stored = dims.prior_cells(tables.dim_user_prior(spark, tables_dir), USER_DIMENSION)
    return dims.versions(changes.unionByName(stored, allowMissingColumns=True)).select(
        "dim_table", "key_value", "column_name", "from_seq", "valid_from", "valid_to", "value")


def write_facts(facts: DataFrame, out_dir: str) -> None:
    """Write fact rows as JSON text, one folder per target topic (``sink_table``)."""
    facts.select("sink_table", "value").write.mode("errorifexists").partitionBy("sink_table").text(out_dir)


def dimension_changes_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension changes of both databases that lack a key value, per dimension table and day."""
    shop = rules.match_at_arrival(_clean(spark, tables_dir), rules.rules_in_force(*_rules(spark, tables_dir)))
    depot = rules.match_current(
        ch.clean_changes(ch.usable_changes(tables.spread(tables.read_table(spark, tables_dir, "depot_changes")))),
        rules.project_rules(tables.read_table(spark, tables_dir, "depot_rules")))
    rejected = [dims.with_null_keys(routed).select("seq", F.col("sink_table").alias("dim_table"),
                                                   timecols.utc_date_of_timestamp("received_at").alias("reject_date"))
                .distinct() for routed in (shop, depot)]
    return rejected[0].union(rejected[1]).groupBy("dim_table", "reject_date").agg(F.count("*").alias("changes"))


# --- payload fields --------------------------------------------------------------------------

def payload_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields that changes carry against columns that rules list: unlisted, never arriving, or in use, with their JSON types.

    Changes are first counted by the shape of their payload, of which there are few, so little is shuffled.
    """
    fields = F.transform(F.map_entries("data"), lambda e: F.struct(e["key"].alias("field"), jsonv.type_name(e["value"]).alias("type")))
    shapes = (_clean(spark, tables_dir).where(F.col("data").isNotNull())
              .select("seq", "source_table", F.array_sort(fields).alias("shape")).distinct()
              .groupBy("source_table", "shape").agg(F.count(F.lit(1)).alias("changes")))
    carried = shapes.select("source_table", "changes", F.explode("shape").alias("f")).select("source_table", "f.*", "changes")
    names = F.concat(F.coalesce(lists.split_names("sink_columns"), F.array().cast("array<string>")), lists.key_columns("sink_pk"))
    listed = final_rules(spark, tables_dir).select("source_table", F.explode(names).alias("field"), F.lit(True).alias("listed"))
    finding = (F.when(F.col("listed").isNull(), "unlisted").when(F.col("changes") == 0, "never_arrives").otherwise("in_use"))
    return (
        carried.unionByName(listed, allowMissingColumns=True).groupBy("source_table", "field")
        .agg(F.bool_or("listed").alias("listed"), F.coalesce(F.sum("changes"), F.lit(0)).alias("changes"),
             F.array_sort(F.collect_set("type")).alias("json_types"))
        .select("source_table", "field", finding.alias("finding"), "changes", "json_types")
    )
