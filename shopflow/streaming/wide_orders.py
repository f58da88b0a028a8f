"""The live wide-order job: order lines with their order, customer, province and product.

It reads the facts that the change-routing job publishes.  Order lines and orders meet in a stream join without a
time limit, so either may come first, by any time.  An order line is published at once, and again whenever its
order becomes known or changes; the newest row of an order line counts.  Dimension values are looked up as of
the order line's place in the feed, so they do not depend on when that happens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow import session
from shopflow.operators import wide_orders as wide
from shopflow.streaming import routing

WIDE_SCHEMA = ("detail_id string, detail_seq bigint, order_seq bigint, order_id string, sku_id string, sku_num bigint, "
               "split_total_amount decimal(20,2), user_id string, province_id string, user_level string, gender string, "
               "province_name string, sku_name string, value string")


def run_available(spark: SparkSession, routing_dir: str, job_dir: str, prior: DataFrame | None = None) -> None:
    """Widen all order lines and orders that the routing job in ``routing_dir`` has published since the last run.

    ``prior`` are dimension cells stored before the routing job began.
    """
    facts = spark.readStream.schema(routing.FACTS_SCHEMA).parquet(os.path.join(routing_dir, "facts"))
    # the same versions never meet twice, even where the routing job had to repeat a batch
    met = wide.with_orders(*wide.details_and_orders(facts)).dropDuplicates(["detail_seq", "order_seq"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        cells = routing.cell_changes(spark, routing_dir)
        rows = wide.with_dimensions(batch, cells if prior is None else cells.unionByName(prior))
        named = [f.split()[0] for f in WIDE_SCHEMA.split(", ")[:-1]]
        (rows.select(*named, F.to_json(F.struct(*named)).alias("value")).write.mode("overwrite")
         .parquet(os.path.join(job_dir, "wide", f"batch_id={batch_id}")))

    with session.live_settings(spark):
        (met.writeStream.foreachBatch(publish).option("checkpointLocation", os.path.join(job_dir, "checkpoint"))
         .trigger(availableNow=True).start().awaitTermination())


def wide_orders(spark: SparkSession, job_dir: str) -> DataFrame:
    """One row per order line, as last published."""
    rows = spark.read.schema(f"{WIDE_SCHEMA}, batch_id bigint").parquet(os.path.join(job_dir, "wide"))
    return wide.latest(rows.drop("batch_id", "value"))
