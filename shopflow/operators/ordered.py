"""Looking back along a key's rows without gathering the key in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(rows: DataFrame, keys: list[str], block: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the latest non-null ``value`` among the rows of the same keys before each row, by ``order``.

    ``block`` is a column that never falls along ``order``.  Rows are compared within their block, and what
    a block ends with is carried to the next ones, one row for each key and block; so a key with very many rows is
    spread over as many tasks as it has blocks.  Keys and ``block`` hold no null.  ``rows`` is read twice.
    """
    parts = [*keys, block]
    ends = rows.groupBy(*parts).agg(F.max_by(value, F.when(value.isNotNull(), F.struct(*order))).alias("_end"))
    earlier = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*parts, F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    inside = Window.partitionBy(*parts).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(carried, parts)
        .withColumn(name, F.coalesce(F.last(value, ignorenulls=True).over(inside), F.col("_carried")))
        .drop("_carried")
    )
