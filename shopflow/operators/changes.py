"""Database change records: parsing, the cleaning filter, routing and column keeping.

A change counts only when its body is a JSON object with a string ``type``; other
lines are quarantined as ``bad_json`` or ``no_type``.  The payload ``data`` stays a
``MAP<STRING, VARIANT>``, so unknown keys survive until a rule picks its columns.
Decimals in it are marked text (``jsonv.keep_numbers``) and keep the digits they came with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions import jsonv, lists

FACT_SINK = "kafka"
DIMENSION_SINK = "hbase"


def parse_change_lines(lines: DataFrame) -> DataFrame:
    """Parse raw change lines.

    Adds ``reason`` (NULL, ``bad_json`` or ``no_type``), ``type``, ``database``,
    ``source_table``, ``operation`` (type without any ``bootstrap-``), ``has_*`` flags,
    ``data`` (map of variants, NULL unless an object) and ``data_length`` (length of
    the compact JSON of ``data`` without null fields).
    """
    df = jsonv.with_parsed(lines, jsonv.keep_numbers("body"), "_v")
    type_v = jsonv.get("_v", "$.type")
    data_v = jsonv.get("_v", "$.data")
    data_map = jsonv.as_map("_v", "$.data")
    typ = jsonv.text(type_v)
    reason = (
        F.when(jsonv.is_string(type_v) & ~typ.startswith(jsonv.WRITTEN), F.lit(None).cast("string"))
        .when(F.col("_v").isNull() | ~jsonv.is_object("_v"), F.lit("bad_json"))
        .otherwise(F.lit("no_type"))
    )
    return df.select(
        *lines.columns,
        reason.alias("reason"),
        typ.alias("type"),
        jsonv.as_written(jsonv.text("_v", "$.database")).alias("database"),
        jsonv.as_written(jsonv.text("_v", "$.table")).alias("source_table"),
        F.replace(typ, F.lit("bootstrap-"), F.lit("")).alias("operation"),
        jsonv.present(jsonv.get("_v", "$.database")).alias("has_database"),
        jsonv.present(jsonv.get("_v", "$.table")).alias("has_table"),
        jsonv.present(data_v).alias("has_data"),
        data_map.alias("data"),
        F.length(F.when(data_map.isNotNull(), jsonv.compact_json(data_map)).otherwise(jsonv.as_written(F.to_json(data_v)))).alias(
            "data_length"
        ),
    )


def usable_changes(lines: DataFrame) -> DataFrame:
    """Parsed changes with a string ``type``, as delivered: a redelivered line comes again.

    Callers that count or list changes drop the copies from their narrow result, so that no
    payload is shuffled for it; the latest value by ``seq`` is the same with copies.
    """
    return parse_change_lines(lines).where(F.col("reason").isNull())


def default_filter() -> Column:
    """The cleaning rule as the routing job applies it.

    Inserts need database, table and type; updates need a payload whose compact JSON
    without nulls is longer than 10 characters.  Case counts; deletes never pass.
    """
    t = F.col("type")
    insert = F.col("has_database") & F.col("has_table") & t.isNotNull() & t.contains("insert")
    update = t.contains("update") & F.col("has_data") & (F.col("data_length") > 10)
    return F.coalesce(insert, F.lit(False)) | F.coalesce(update, F.lit(False))


def strict_filter() -> Column:
    """Every source and payload check applied to inserts and updates alike."""
    t = F.col("type")
    return F.coalesce(
        F.col("has_database") & F.col("has_table") & F.col("has_data")
        & (t.contains("insert") | t.contains("update")) & (F.col("data_length") > 10),
        F.lit(False),
    )


def clean_changes(changes: DataFrame, strict: bool = False) -> DataFrame:
    return changes.where(strict_filter() if strict else default_filter())


def keep_sink_columns(routed: DataFrame) -> DataFrame:
    """Add ``kept``: the payload entries whose key the row's rule lists (trimmed, exact case)."""
    cols = lists.split_names("sink_columns")
    return routed.withColumn(
        "kept", F.map_filter(F.col("data"), lambda k, x: F.coalesce(F.array_contains(cols, k), F.lit(False)))
    )


def fact_value(kept: Column | str = "kept") -> Column:
    """The fact payload: kept entries as compact JSON, null values left out."""
    kept = F.col(kept) if isinstance(kept, str) else kept
    return jsonv.compact_json(kept)


def sink_kind() -> Column:
    """``fact``, ``dimension`` or NULL (no sink) from ``sink_type``, ignoring case."""
    st = F.lower(F.col("sink_type"))
    return F.when(st == F.lit(FACT_SINK), F.lit("fact")).when(st == F.lit(DIMENSION_SINK), F.lit("dimension"))
