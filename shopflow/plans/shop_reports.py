"""Reports that bring the behaviour log and the database changes together: orders, products, customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow import session
from shopflow.functions import jsonv, timecols
from shopflow.operators import changes as ch
from shopflow.operators import dimensions as dims
from shopflow.operators import logs, ordered
from shopflow.plans import change_reports
from shopflow.sources import tables

ORDER_FACTS = "dwd_order_info"
PAYMENT_FACTS = "dwd_payment_info"
DETAIL_FACTS = "dwd_order_detail"
AMOUNT = "decimal(28,2)"


def _amount(text: Column) -> Column:
    return text.try_cast(AMOUNT)


def _total(amount: Column | str) -> Column:
    return F.sum(amount).cast(AMOUNT)


def latest_facts(facts: DataFrame, topic: str, *fields: str) -> DataFrame:
    """The newest fact of each ``id`` on a topic, with these payload fields as text; facts without an id are left out."""
    rows = facts.where(F.col("sink_table") == F.lit(topic)).select(
        "seq", *[dims.cell_text(F.col("kept")[f]).alias(f) for f in ("id", *fields)])
    return (rows.where(F.col("id").isNotNull()).groupBy("id")
            .agg(F.max_by(F.struct(*fields), "seq").alias("_f")).select("id", "_f.*"))


def order_payment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders against their payments: matched, unpaid, paid without an order, or amounts that differ."""
    facts = change_reports.fact_rows(change_reports.routed_at_arrival(spark, tables_dir))
    orders = latest_facts(facts, ORDER_FACTS, "total_amount").select(
        F.col("id").alias("order_id"), F.lit(True).alias("is_order"), _amount(F.col("total_amount")).alias("amount"))
    payments = latest_facts(facts, PAYMENT_FACTS, "order_id", "total_amount").where(F.col("order_id").isNotNull()).select(
        "order_id", F.lit(False).alias("is_order"), _amount(F.col("total_amount")).alias("amount"))
    sides = orders.union(payments).groupBy("order_id").agg(
        F.bool_or("is_order").alias("ordered"),
        F.bool_or(~F.col("is_order")).alias("paid"),
        F.max(F.when(F.col("is_order"), F.col("amount"))).alias("order_amount"),
        _total(F.when(~F.col("is_order"), F.col("amount"))).alias("paid_amount"),
    )
    outcome = (
        F.when(~F.col("ordered"), "no_order")
        .when(~F.col("paid"), "unpaid")
        .when(F.col("order_amount") == F.col("paid_amount"), "matched")
        .otherwise("differs")
    )
    return sides.select("order_id", "order_amount", "paid_amount", outcome.alias("outcome"))


def _valid_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.parse_log_lines(tables.log_lines(spark, tables_dir)).where(F.col("reason").isNull())


def _viewed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions and page views of products: stat_date, sku_id, kind.

    Each record is first reduced to its products, so that dropping redelivered lines shuffles no body.
    """
    def product(of: Column) -> Column:
        return F.when(jsonv.text(of, "$.item_type") == F.lit("sku_id"), jsonv.text(of, "$.item"))

    records = _valid_records(spark, tables_dir)
    is_page = ~F.col("has_start") & F.col("has_page")
    shown = F.coalesce(F.transform("displays", product), F.array().cast("array<string>"))
    per_record = records.select(
        "seq", timecols.day_of_ms("ts").alias("stat_date"),
        F.filter(shown, lambda s: s.isNotNull()).alias("shown"),
        F.when(is_page, product(jsonv.get("record", "$.page"))).alias("viewed"),
    ).where((F.size("shown") > 0) | F.col("viewed").isNotNull()).distinct()
    events = F.concat(
        F.transform("shown", lambda s: F.struct(s.alias("sku_id"), F.lit("impression").alias("kind"))),
        F.array(F.struct(F.col("viewed").alias("sku_id"), F.lit("page_view").alias("kind"))),
    )
    return per_record.select("stat_date", F.explode(events).alias("e")).select("stat_date", "e.sku_id", "e.kind")


def product_funnel_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's day: impressions, page views, cart adds, favourites, and order lines with units and amount."""
    inserts = (
        ch.clean_changes(ch.usable_changes(tables.change_lines(spark, tables_dir)))
        .where((F.col("operation") == F.lit("insert")) & F.col("source_table").isin("cart_info", "favor_info", "order_detail"))
        .select("seq", timecols.utc_date_of_timestamp("received_at").alias("stat_date"),
                dims.cell_text(F.col("data")["sku_id"]).alias("sku_id"), F.col("source_table").alias("kind"),
                _amount(dims.cell_text(F.col("data")["sku_num"])).alias("units"),
                _amount(dims.cell_text(F.col("data")["split_total_amount"])).alias("amount"))
        .distinct().drop("seq")
    )
    def events(kind: str, name: str) -> Column:
        return F.count_if(F.col("kind") == F.lit(kind)).alias(name)

    def ordered(column: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == F.lit("order_detail"), F.col(column))), F.lit(0))

    return (
        _viewed_products(spark, tables_dir).unionByName(inserts, allowMissingColumns=True)
        .where(F.col("sku_id").isNotNull())
        .groupBy("stat_date", "sku_id")
        .agg(events("impression", "impressions"), events("page_view", "page_views"), events("cart_info", "cart_adds"),
             events("favor_info", "favorites"), events("order_detail", "order_lines"),
             ordered("units").cast("bigint").alias("units"), ordered("amount").cast(AMOUNT).alias("amount"))
    )


def customer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per customer: the stored user data, page views and devices, and orders with their amount."""
    cells = change_reports.dimension_tables(spark, tables_dir).where(
        F.col("dim_table") == F.lit(change_reports.USER_DIMENSION))
    stored = cells.select(
        F.col("key_value").alias("user_id"), F.lit(True).alias("known"),
        *[F.when(F.col("column_name") == F.lit(c), F.col("value")).alias(c) for c in ("user_level", "gender")])
    views = (
        logs.page_logs(_valid_records(spark, tables_dir))
        .select("seq", "mid", jsonv.text("record", "$.common.uid").alias("user_id")).distinct()
        .groupBy("user_id", "mid").agg(F.count(F.lit(1)).alias("page_views"))
        .select("user_id", "page_views", F.lit(1).alias("device"))
    )
    facts = change_reports.fact_rows(change_reports.routed_at_arrival(spark, tables_dir))
    orders = latest_facts(facts, ORDER_FACTS, "user_id", "total_amount").select(
        "user_id", F.lit(1).alias("order"), _amount(F.col("total_amount")).alias("amount"))
    return (
        stored.unionByName(views, allowMissingColumns=True).unionByName(orders, allowMissingColumns=True)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.coalesce(F.bool_or("known"), F.lit(False)).alias("known"),
             F.max("user_level").alias("user_level"), F.max("gender").alias("gender"),
             F.coalesce(F.sum("page_views"), F.lit(0)).alias("page_views"), F.count("device").alias("devices"),
             F.count("order").alias("orders"), F.coalesce(_total("amount"), F.lit(0)).cast(AMOUNT).alias("order_amount"))
    )


def _utc_time(text: Column) -> Column:
    """A time written ``yyyy-MM-dd HH:mm:ss`` in UTC; NULL for anything else."""
    exact = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    return F.when(exact, F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")))


def sales_by_province_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, customers, paid orders and revenue per day and province."""
    facts = change_reports.fact_rows(change_reports.routed_at_arrival(spark, tables_dir))
    paid = latest_facts(facts, PAYMENT_FACTS, "order_id").select(F.col("order_id").alias("id"), F.lit(1).alias("paid")).distinct()
    orders = latest_facts(facts, ORDER_FACTS, "create_time", "province_id", "user_id", "total_amount").join(paid, "id", "left")
    sales = orders.groupBy(timecols.utc_date_of_timestamp(_utc_time(F.col("create_time"))).alias("order_date"), "province_id").agg(
        F.count(F.lit(1)).alias("orders"), F.countDistinct("user_id").alias("customers"), F.count("paid").alias("paid_orders"),
        F.coalesce(_total(_amount(F.col("total_amount"))), F.lit(0)).cast(AMOUNT).alias("amount"))
    names = change_reports.dimension_tables(spark, tables_dir).where(
        (F.col("dim_table") == F.lit("dim_base_province")) & (F.col("column_name") == F.lit("name"))).select(
        F.col("key_value").alias("province_id"), F.col("value").alias("province_name"))
    return sales.join(names, "province_id", "left").select(
        "order_date", "province_id", "province_name", "orders", "customers", "paid_orders", "amount")


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of products that some order holds, and how much more often than by chance (``lift``)."""
    facts = change_reports.fact_rows(change_reports.routed_at_arrival(spark, tables_dir))
    lines = session.checkpoint(latest_facts(facts, DETAIL_FACTS, "order_id", "sku_id").select("order_id", "sku_id").dropna().distinct())
    single = lines.groupBy("sku_id").agg(F.count(F.lit(1)).alias("orders"))
    a, b = (lines.select("order_id", F.col("sku_id").alias(name)) for name in ("sku_a", "sku_b"))
    pairs = (a.join(b, "order_id").where(F.col("sku_a") < F.col("sku_b"))
             .groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("orders_together")))
    for name in ("a", "b"):
        pairs = pairs.join(single.select(F.col("sku_id").alias(f"sku_{name}"), F.col("orders").alias(f"orders_{name}")), f"sku_{name}")
    n = lines.select("order_id").distinct().count()
    lift = F.col("orders_together") * F.lit(float(n)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("sku_a", "sku_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def order_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with the last recommendation, promotion, search or activity its customer followed before it.

    Orders and page logs are merged per customer in order of time, an hour at a time, so that a customer with
    very many of either is spread over tasks.
    """
    facts = change_reports.fact_rows(change_reports.routed_at_arrival(spark, tables_dir))
    orders = session.checkpoint(latest_facts(facts, ORDER_FACTS, "user_id", "create_time", "total_amount").select(
        F.col("id").alias("order_id"), "user_id", _utc_time(F.col("create_time")).alias("ordered_at"),
        _amount(F.col("total_amount")).alias("order_amount")))
    touches = logs.page_logs(_valid_records(spark, tables_dir)).select(
        jsonv.text("record", "$.common.uid").alias("user_id"), "ts", F.lit(0).alias("is_order"), "seq",
        F.struct(F.col("seq").alias("touch_seq"), F.col("ts").alias("touch_ts"),
                 jsonv.text("record", "$.page.source_type").alias("source_type"), "channel").alias("touch"),
    ).where(F.col("user_id").isNotNull() & F.col("touch.source_type").isNotNull())
    asked = orders.where(F.col("user_id").isNotNull() & F.col("ordered_at").isNotNull()).select(
        "user_id", F.unix_millis("ordered_at").alias("ts"), F.lit(1).alias("is_order"), "order_id")
    merged = session.checkpoint(touches.unionByName(asked, allowMissingColumns=True)
                                .withColumn("_hour", F.floor(F.col("ts") / F.lit(3_600_000))))
    found = ordered.with_previous(merged, ["user_id"], "_hour", ["ts", "is_order", "seq"], F.col("touch"), "last")
    found = found.where(F.col("is_order") == 1).select("order_id", "last.*")
    return orders.join(found, "order_id", "left").select(
        "order_id", "user_id", "ordered_at", "order_amount", "touch_seq", "touch_ts", "source_type", "channel")
