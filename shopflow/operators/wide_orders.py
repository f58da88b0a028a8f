"""Order lines widened by their order and by the dimension values of their time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow import session
from shopflow.functions import jsonv
from shopflow.operators import dimensions as dims
from shopflow.operators import ordered

DETAIL_FACTS = "dwd_order_detail"
ORDER_FACTS = "dwd_order_info"

#: Columns taken from dimension tables: the table, its column, and the column of the order line that holds the key.
LOOKUPS = {
    "user_level": ("dim_user_info", "user_level", "user_id"),
    "gender": ("dim_user_info", "gender", "user_id"),
    "province_name": ("dim_base_province", "name", "province_id"),
    "sku_name": ("dim_sku_info", "sku_name", "sku_id"),
}
# changes and lookups of one cell are compared in blocks of this many positions in the feed
BLOCK = 1_000_000


def details_and_orders(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Order lines and orders from routed facts (``sink_table, seq, value``); those without an id are left out."""
    parsed = jsonv.with_parsed(facts.where(F.col("sink_table").isin(DETAIL_FACTS, ORDER_FACTS)), jsonv.keep_numbers("value"), "_v")

    def field(name: str) -> Column:
        return dims.cell_text(jsonv.get("_v", f"$.{name}"))

    known = parsed.where(field("id").isNotNull())
    details = known.where(F.col("sink_table") == F.lit(DETAIL_FACTS)).select(
        field("id").alias("detail_id"), F.col("seq").alias("detail_seq"), field("order_id").alias("order_id"), field("sku_id").alias("sku_id"),
        field("sku_num").try_cast("bigint").alias("sku_num"), field("split_total_amount").try_cast("decimal(20,2)").alias("split_total_amount"))
    orders = known.where(F.col("sink_table") == F.lit(ORDER_FACTS)).select(
        field("id").alias("_order"), F.col("seq").alias("order_seq"), field("user_id").alias("user_id"), field("province_id").alias("province_id"))
    return details, orders


def with_orders(details: DataFrame, orders: DataFrame) -> DataFrame:
    """Every order line alone, and once more with each version of its order; works on streams, whichever side comes first."""
    alone = details.select("*", *[F.lit(None).cast(orders.schema[c].dataType).alias(c) for c in ("order_seq", "user_id", "province_id")])
    return alone.unionByName(details.join(orders, F.col("order_id") == F.col("_order")).drop("_order"))


def with_dimensions(details: DataFrame, cells: DataFrame) -> DataFrame:
    """Add the ``LOOKUPS``: what each cell held after exactly the changes of smaller ``seq`` than the order line's.

    ``cells`` are all dimension changes ever made (``dimensions.dimension_cells``).  Changes and lookups are merged
    in the order of the feed, block by block, so neither a busy product nor a busy customer lands in one task.
    """
    details = session.checkpoint(details)
    cell = ["dim_table", "key_value", "column_name"]
    wanted = F.array(*[F.struct(F.lit(table).alias("dim_table"), F.col(key).alias("key_value"), F.lit(column).alias("column_name"))
                       for table, column, key in LOOKUPS.values()])
    lookups = (details.select(F.col("detail_seq").alias("seq"), F.explode(wanted).alias("c")).select("seq", "c.*")
               .where(F.col("key_value").isNotNull()).distinct())
    changes = cells.join(lookups.select(*cell).distinct(), cell, "left_semi").select(*cell, "seq", F.struct("value").alias("held"))
    merged = session.checkpoint(changes.unionByName(lookups, allowMissingColumns=True)
                                .withColumn("_block", F.floor(F.col("seq") / F.lit(BLOCK))))
    found = ordered.with_previous(merged, cell, "_block", ["seq"], F.col("held"), "before").where(
        F.col("held").isNull() & F.col("before").isNotNull())
    for name, (table, column, key) in LOOKUPS.items():
        mine = found.where((F.col("dim_table") == F.lit(table)) & (F.col("column_name") == F.lit(column))).select(
            F.col("seq").alias("detail_seq"), F.col("key_value").alias(key), F.col("before.value").alias(name))
        details = details.join(mine, ["detail_seq", key], "left")
    return details


def latest(wide: DataFrame) -> DataFrame:
    """The newest row of each order line: its own last version, with the last version of its order."""
    rest = [c for c in wide.columns if c != "detail_id"]
    version = F.struct("detail_seq", F.coalesce("order_seq", F.lit(-1)))
    return wide.groupBy("detail_id").agg(F.max_by(F.struct(*rest), version).alias("_w")).select("detail_id", "_w.*")
