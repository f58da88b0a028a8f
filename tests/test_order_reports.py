"""Sales, baskets and attribution of orders against plain Python over the same feeds."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from shopflow.functions import jsonv
from shopflow.operators import logs
from shopflow.plans import shop_reports
from shopflow.sources import tables
from tests.brute_changes import Feed


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def case(request):
    folder = request.getfixturevalue(request.param)
    feed = Feed(folder)
    latest = defaultdict(dict)
    for f in sorted(feed.facts(at_arrival=True), key=lambda f: f["seq"]):
        row = {k: v if isinstance(v, str) else str(v) for k, v in json.loads(f["value"], parse_float=Decimal, parse_int=Decimal).items()}
        if "id" in row:
            latest[f["sink_table"]][row["id"]] = row
    return folder, feed, latest


def _time(text):
    try:
        return dt.datetime.strptime(text or "", "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None


def test_sales(spark, case):
    folder, feed, latest = case
    paid = {p.get("order_id") for p in latest["dwd_payment_info"].values()}
    provinces = {k: v for t, k, c, v in feed.dimension_state(True, True) if (t, c) == ("dim_base_province", "name")}
    groups = defaultdict(list)
    for o in latest["dwd_order_info"].values():
        at = _time(o.get("create_time"))
        groups[at and at.date(), o.get("province_id")].append(o)
    want = {(day, p, provinces.get(p), len(os_), len({o["user_id"] for o in os_ if "user_id" in o}), sum(o["id"] in paid for o in os_),
             sum((Decimal(o["total_amount"]) for o in os_ if "total_amount" in o), Decimal(0))) for (day, p), os_ in groups.items()}
    rows = [tuple(r) for r in shop_reports.sales_by_province_day(spark, folder).collect()]
    assert want and set(rows) == want and len(rows) == len(want)


def test_baskets(spark, case):
    folder, _, latest = case
    baskets = defaultdict(set)
    for d in latest["dwd_order_detail"].values():
        if "order_id" in d and "sku_id" in d:
            baskets[d["order_id"]].add(d["sku_id"])
    single = Counter(s for b in baskets.values() for s in b)
    pairs = Counter(p for b in baskets.values() for p in combinations(sorted(b), 2))
    rows = shop_reports.products_bought_together(spark, folder).collect()
    assert {(r.sku_a, r.sku_b): r.orders_together for r in rows} == dict(pairs) and len(rows) == len(pairs) > 0
    assert all((r.orders_a, r.orders_b) == (single[r.sku_a], single[r.sku_b])
               and r.lift == pytest.approx(r.orders_together * len(baskets) / (r.orders_a * r.orders_b)) for r in rows)


def test_attribution(spark, case):
    folder, _, latest = case
    pages = logs.page_logs(logs.valid_records(tables.log_lines(spark, folder))).select(
        jsonv.text("record", "$.common.uid").alias("uid"), "ts", "seq", jsonv.text("record", "$.page.source_type").alias("kind"), "channel")
    touches = defaultdict(list)
    for r in pages.where("uid is not null and kind is not null").collect():
        touches[r.uid].append((r.ts, r.seq, r.kind, r.channel))
    want = {}
    for key, o in latest["dwd_order_info"].items():
        at = _time(o.get("create_time"))
        ts = at and int(at.timestamp() * 1000)
        before = [t for t in touches.get(o.get("user_id"), []) if at and t[0] <= ts]
        ts, seq, kind, channel = max(before, key=lambda t: t[:2], default=(None,) * 4)
        want[key] = (o.get("user_id"), o.get("total_amount") and Decimal(o["total_amount"]), seq, ts, kind, channel)
    rows = shop_reports.order_attribution(spark, folder).collect()
    assert {r.order_id: (r.user_id, r.order_amount, r.touch_seq, r.touch_ts, r.source_type, r.channel) for r in rows} == want
    assert len(rows) == len(want) and any(w[2] for w in want.values())
