"""Predicting who orders again: checked on later orders, and the facts it rests on in plain Python."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from vitrine.plans import retention
from vitrine.schemas import RAW_SCHEMAS
from vitrine.sources import tables as t

QUARTER = dt.date(2025, 10, 1)


def test_buyers_who_return_rank_higher(spark, small_dir, scratch):
    orders = t.orders(spark, small_dir)
    got = {r.user_id: r for r in retention.repeat_purchase_model(spark, orders, scratch, QUARTER).collect()}
    latest: dict = {}
    for o in orders.collect():
        if o.order_id not in latest or latest[o.order_id].ingested_at < o.ingested_at:
            latest[o.order_id] = o
    times: dict = {}
    for o in latest.values():
        try:
            created = dt.datetime.strptime(o.created_at or "", "%Y-%m-%d %H:%M")
        except ValueError:
            continue
        if o.user_id is not None and len(o.created_at) == 16:
            times.setdefault(o.user_id, []).append(created.date())
    want = {u: any(QUARTER <= d < dt.date(2026, 1, 1) for d in days) for u, days in times.items() if min(days) < QUARTER}
    assert {u: r.returned for u, r in got.items()} == want

    yes, no = ([r.probability for r in got.values() if r.returned is x] for x in (True, False))
    right = sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))
    assert right >= 0.55 and all(0 <= r.probability <= 1 for r in got.values())
    assert abs(spark.read.parquet(f"{scratch}/metrics").first()[0] - right) < 1e-6


def test_later_orders_do_not_change_predictions(spark, small_dir, scratch):
    orders = t.orders(spark, small_dir)
    past = orders.filter(F.col("created_at") < "2025-10")
    both = [{r.user_id: round(r.probability, 9) for r in retention.repeat_purchase_model(spark, o, f"{scratch}/{i}", QUARTER).collect()} for i, o in enumerate((orders, past))]
    assert both[0] == both[1]


def test_without_orders_there_are_no_buyers(spark, scratch):
    assert retention.repeat_purchase_model(spark, spark.createDataFrame([], RAW_SCHEMAS["order_raw"]), scratch, QUARTER).isEmpty()
