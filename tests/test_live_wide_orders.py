"""The live wide-order job on a few facts made up for the test."""

from __future__ import annotations

import os

from shopflow import session
from shopflow.streaming import routing, wide_orders


def test_state_of_the_join_follows_the_cores(spark, tmp_path):
    routed, job = str(tmp_path / "routed"), str(tmp_path / "job")
    rows = [(1, '{"id":"7","order_id":"5","sku_id":"3","sku_num":"2"}', "dwd_order_detail"), (2, '{"id":"5","user_id":"9"}', "dwd_order_info")]
    facts = spark.createDataFrame(rows, "seq bigint, value string, sink_table string").selectExpr("*", "now() AS received_at", "0 AS batch_id")
    facts.write.partitionBy("batch_id", "sink_table").parquet(os.path.join(routed, "facts"))
    spark.createDataFrame([], routing.CELLS_SCHEMA).drop("batch_id").write.parquet(os.path.join(routed, routing.DIMENSIONS, "batch_id=0"))
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    try:
        spark.conf.set(name, "40")
        wide_orders.run_available(spark, routed, job)
    finally:
        spark.conf.set(name, before)
    assert [(r.detail_id, r.user_id, r.sku_num) for r in wide_orders.wide_orders(spark, job).collect()] == [("7", "9", 2)]
    stores = [d for d in os.listdir(os.path.join(job, "checkpoint", "state", "0")) if d.isdigit()]
    assert len(stores) == max(spark.sparkContext.defaultParallelism, session.LEAST_LIVE_PARTITIONS)
