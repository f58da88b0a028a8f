"""Orders, products, customers and dimension history, stated again in plain Python or checked by their laws."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from shopflow.plans import change_reports, log_reports, shop_reports
from tests.brute_changes import Feed
from tests.compare import diff, spark_rows
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request):
    return os.path.join(data_root(), request.param)


def text(value):
    return None if value is None else str(value)


def newest(tables_dir, topic):
    """The payload of the newest fact of each id on a topic."""
    found = {}
    for fact in sorted((f for f in Feed(tables_dir).facts(at_arrival=True) if f["sink_table"] == topic), key=lambda f: f["seq"]):
        payload = json.loads(fact["value"], parse_float=Decimal)
        if payload.get("id") is not None:
            found[text(payload["id"])] = payload
    return found


def test_orders_against_payments(spark, tables_dir):
    orders, paid = newest(tables_dir, "dwd_order_info"), defaultdict(list)
    for payment in newest(tables_dir, "dwd_payment_info").values():
        if payment.get("order_id") is not None:
            paid[text(payment["order_id"])].append(payment.get("total_amount"))
    expected = {}
    for key in orders.keys() | paid.keys():
        due = orders[key].get("total_amount") if key in orders else None
        amounts = [Decimal(a) for a in paid.get(key, []) if a is not None]
        total = sum(amounts) if amounts else None
        outcome = ("no_order" if key not in orders else "unpaid" if key not in paid
                   else "matched" if due is not None and total is not None and Decimal(due) == total else "differs")
        expected[key] = (None if due is None else Decimal(due), total, outcome)
    rows = shop_reports.order_payment_reconciliation(spark, tables_dir).collect()
    assert {r.order_id: (r.order_amount, r.paid_amount, r.outcome) for r in rows} == expected
    assert len(rows) == len(expected) > 0


def test_customers_hold_every_order_and_known_user(spark, tables_dir):
    rows = shop_reports.customer_profile(spark, tables_dir).collect()
    assert len({r.user_id for r in rows}) == len(rows)
    orders = [o for o in newest(tables_dir, "dwd_order_info").values() if o.get("user_id") is not None]
    assert {r.user_id: r.orders for r in rows if r.orders} == Counter(text(o["user_id"]) for o in orders)
    assert sum(r.order_amount for r in rows) == sum(Decimal(o["total_amount"]) for o in orders if o.get("total_amount") is not None)
    cells = change_reports.dimension_tables(spark, tables_dir).where("dim_table = 'dim_user_info'").collect()
    assert {r.user_id for r in rows if r.known} == {c.key_value for c in cells}
    levels = {c.key_value: c.value for c in cells if c.column_name == "user_level"}
    assert all(r.user_level == levels.get(r.user_id) for r in rows)


def test_product_funnel_sums(spark, tables_dir):
    """Row by row over the raw lines; a line's product counts once however often it was delivered."""
    expected = defaultdict(Counter)
    valid = {r.seq for r in log_reports.correct_new_visitors(spark, tables_dir).select("seq").collect()}
    for line in {r.seq: r for r in spark.read.parquet(f"{tables_dir}/log_lines.parquet").collect()}.values():
        if line.seq not in valid:
            continue
        record = json.loads(line.body)
        day = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(record["ts"]))).date()
        seen = [("impressions", d) for d in record.get("displays") or []]
        if record.get("page") is not None and record.get("start") is None:
            seen.append(("page_views", record["page"]))
        for kind, part in seen:
            if part and part.get("item_type") == "sku_id" and part.get("item") is not None:
                expected[day, text(part["item"])][kind] += 1
    feed = Feed(tables_dir)
    kinds = {"cart_info": "cart_adds", "favor_info": "favorites", "order_detail": "order_lines"}
    rows = shop_reports.product_funnel_by_day(spark, tables_dir).collect()
    assert {(r.stat_date, r.sku_id): (r.impressions, r.page_views) for r in rows if r.impressions or r.page_views} == {
        k: (n["impressions"], n["page_views"]) for k, n in expected.items()}
    added = Counter(kinds[feed.table_key(c)[0]] for c in feed.changes
                    if feed.passes(c) and c["operation"] == "insert" and feed.table_key(c)[0] in kinds
                    and (c["data"] or {}).get("sku_id") is not None)
    assert {k: sum(r[k] for r in rows) for k in kinds.values()} == {k: added[k] for k in kinds.values()}


def test_history_gives_the_tables_of_any_time(spark, tables_dir):
    history = change_reports.dimension_history(spark, tables_dir).persist()
    cell = ["dim_table", "key_value", "column_name", "value"]
    now, tables = spark_rows(history.where("valid_to IS NULL").select(*cell)), spark_rows(
        change_reports.dimension_tables(spark, tables_dir))
    assert now == tables, diff(now, tables)
    as_of = "TIMESTAMP '2024-03-07 00:00:00'"
    then = spark_rows(history.where(f"(valid_from IS NULL OR valid_from < {as_of}) AND (valid_to IS NULL OR valid_to >= {as_of})")
                      .select(*cell))
    snapshot = spark_rows(change_reports.dimension_snapshot_as_of(spark, tables_dir))
    assert then == snapshot, diff(then, snapshot)
    history.unpersist()
