"""Dimension tables fed by routed changes: schemas from rules, cells, and upserts.

A dimension change sets every column its rule lists to the payload value as text
(strings as they are, numbers as written in the body) or NULL when the payload
lacks it; columns the rule does not list keep their value.  The row key is the
rule's ``sink_pk`` columns (NULL means ``id``), values joined by ``,``; a change
with a NULL key part is rejected.

Tables are kept in long form, one row per ``(dim_table, key_value, column_name)``,
so the net effect of any series of upserts is an aggregation: the value of the
greatest ``seq`` per cell.  It combines map-side and never gathers a table, a key
or a batch in one task, and applying changes in consecutive ``seq`` ranges one
after another gives the same cells as applying them all at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow import session
from shopflow.functions import jsonv, lists
from shopflow.operators import ordered
from shopflow.operators.rules import RULE_COLUMNS

NAME_PATTERN = r"^[A-Za-z_][A-Za-z0-9_]*$"
CELL_COLUMNS = ["dim_table", "key_value", "column_name", "value"]


def _names_valid(names: Column) -> Column:
    return F.forall(names, lambda x: x.rlike(NAME_PATTERN))


def valid_rule() -> Column:
    """A dimension rule whose table and column names are plain identifiers."""
    return (
        F.coalesce(F.col("sink_table").rlike(NAME_PATTERN), F.lit(False))
        & F.coalesce(_names_valid(lists.split_names("sink_columns")), F.lit(True))
        & _names_valid(lists.key_columns("sink_pk"))
    )


def dimension_rules(route_rules: DataFrame, rule_changes: DataFrame) -> DataFrame:
    """Every dimension rule ever stated: starting rules and ``+I``/``+U`` changes, ``hbase`` sinks."""
    stated = route_rules.select(*RULE_COLUMNS).unionByName(
        rule_changes.where(F.col("op").isin("+I", "+U")).select(*RULE_COLUMNS)
    )
    return stated.where(F.lower("sink_type") == F.lit("hbase"))


def dimension_schemas(route_rules: DataFrame, rule_changes: DataFrame) -> DataFrame:
    """Columns and keys of each dimension table: the union over all its valid rules.

    Every column is text; ``sink_extend`` is a table property and is never executed.
    Columns: dim_table, column_name, is_key.
    """
    rules = dimension_rules(route_rules, rule_changes).where(valid_rule())
    cols = rules.select(
        F.col("sink_table").alias("dim_table"),
        F.explode(
            F.concat(
                F.transform(F.coalesce(lists.split_names("sink_columns"), F.array().cast("array<string>")),
                            lambda c: F.struct(c.alias("name"), F.lit(False).alias("key"))),
                F.transform(lists.key_columns("sink_pk"), lambda c: F.struct(c.alias("name"), F.lit(True).alias("key"))),
            )
        ).alias("c"),
    )
    return cols.groupBy("dim_table", F.col("c.name").alias("column_name")).agg(F.bool_or("c.key").alias("is_key"))


def table_properties(route_rules: DataFrame, rule_changes: DataFrame) -> DataFrame:
    """``sink_extend`` suffixes per dimension table, kept as properties only."""
    return (
        dimension_rules(route_rules, rule_changes)
        .where(valid_rule() & F.col("sink_extend").isNotNull())
        .groupBy(F.col("sink_table").alias("dim_table"))
        .agg(F.array_sort(F.collect_set("sink_extend")).alias("extends"))
    )


def cell_text(v: Column) -> Column:
    """A payload value as stored text: strings as is, numbers as written in the body, NULL if absent or null."""
    return jsonv.as_written(jsonv.text(v))


def dimension_cells(dims: DataFrame, *extra: str) -> DataFrame:
    """Explode routed dimension changes into cells; ``extra`` columns come along.

    Input: routed rows with ``seq``, ``data``, ``sink_table``, ``sink_columns``,
    ``sink_pk``.  Rows with an invalid rule or a NULL key part are dropped.
    Columns: dim_table, key_value, column_name, value, seq.
    """
    keys = lists.key_columns("sink_pk")
    with_key = dims.where(valid_rule()).withColumn(
        "_parts", F.transform(keys, lambda k: cell_text(F.col("data")[k]))
    )
    keyed = with_key.where(F.col("data").isNotNull() & ~F.exists("_parts", lambda p: p.isNull())).withColumn(
        "key_value", F.array_join("_parts", ",")
    )
    # all values are read before the explode, so no payload is copied to each of its cells
    cells = F.transform(F.array_distinct(lists.split_names("sink_columns")), lambda c: F.struct(
        c.alias("column_name"), cell_text(F.col("data")[c]).alias("value")))
    return keyed.select(F.col("sink_table").alias("dim_table"), "key_value", "seq", *extra,
                        F.explode(cells).alias("c")).select(
        "dim_table", "key_value", "c.column_name", "c.value", "seq", *extra)


def rejected_keys(dims: DataFrame) -> DataFrame:
    """Routed dimension changes whose key has a NULL part."""
    keys = lists.key_columns("sink_pk")
    parts = F.transform(keys, lambda k: cell_text(F.col("data")[k]))
    return dims.where(valid_rule()).where(F.col("data").isNull() | F.exists(parts, lambda p: p.isNull()))


def with_null_keys(routed: DataFrame) -> DataFrame:
    """Routed dimension changes that cannot be stored, whole, with ``null_keys``: their key columns without a value.

    A column has no value if ``data`` lacks it or holds null; empty strings are values.
    """
    absent = F.filter(lists.key_columns("sink_pk"), lambda k: ~jsonv.present(F.col("data")[k]))
    return (routed.where((F.lower("sink_type") == F.lit("hbase")) & F.col("data").isNotNull())
            .withColumn("null_keys", absent).where(F.size("null_keys") > 0))


def prior_cells(table: DataFrame, dim_table: str, key_column: str = "id") -> DataFrame:
    """A stored dimension table in cell form, older than every change (``seq`` = -1)."""
    cols = table.columns
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                for c in cols]))
    return table.select(F.col(key_column).cast("string").alias("key_value"), stack.alias("c")).select(
        F.lit(dim_table).alias("dim_table"), "key_value", "c.column_name", "c.value", F.lit(-1).cast("bigint").alias("seq")
    )


def snapshot(cells: DataFrame) -> DataFrame:
    """Net effect of upserts: the value with the greatest ``seq`` per cell."""
    return cells.groupBy("dim_table", "key_value", "column_name").agg(F.max_by("value", "seq").alias("value"))


def snapshot_with_seq(cells: DataFrame) -> DataFrame:
    """``snapshot`` keeping the winning ``seq``, so snapshots can be merged again later."""
    return cells.groupBy("dim_table", "key_value", "column_name").agg(
        F.max_by(F.struct("value", "seq"), "seq").alias("w")
    ).select("dim_table", "key_value", "column_name", "w.value", "w.seq")


# changes of one cell are compared in blocks of this many positions in the feed
HISTORY_BLOCK = 1_000_000


def versions(cells: DataFrame) -> DataFrame:
    """The values each cell has held, in ``seq`` order: from_seq, valid_from, valid_to and value.

    ``cells`` have ``received_at``; those stored before the feed have a negative ``seq`` and start at
    NULL.  A change that sets the value a cell has already starts no version.
    """
    cell = ["dim_table", "key_value", "column_name"]
    block = F.floor(F.col("seq") / F.lit(HISTORY_BLOCK))
    cells = session.checkpoint(cells.withColumn("_block", block))
    known = ordered.with_previous(cells, cell, "_block", ["seq"], F.struct("value"), "_before")
    starts = session.checkpoint(
        known.where(F.col("_before").isNull() | ~F.col("value").eqNullSafe(F.col("_before.value")))
        .select(*cell, "value", F.when(F.col("seq") >= 0, F.col("seq")).alias("from_seq"),
                F.col("received_at").alias("valid_from"), (-F.col("seq")).alias("_back"), (-F.col("_block")).alias("_block")))
    # seen backwards, the version before is the one that follows
    return ordered.with_previous(starts, cell, "_block", ["_back"], F.col("valid_from"), "valid_to").drop("_back", "_block")
