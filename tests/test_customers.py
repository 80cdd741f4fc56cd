"""The customer master against plain Python, and refused fact rows that are loaded later."""

from __future__ import annotations

import os
import re

import pytest

from conftest import data_root
from vitrine import queries
from vitrine.plans import customers, warehouse
from vitrine.schemas import RAW_SCHEMAS
from vitrine.sources import tables as t
from vitrine.sources import warehouse as wh


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_customer_master(spark, scratch, data_set):
    folder = os.path.join(data_root(), data_set)
    if not os.path.isdir(folder):
        pytest.skip(f"no {data_set} tables")
    users, orders = t.users(spark, folder), t.orders(spark, folder)
    got = {r.cluster_id: r for r in customers.build_customer_master(users, orders, scratch).collect()}
    of = {r.user_id: r.cluster_id for r in queries.user_identity_clusters(spark, folder).collect()}
    assert {r.user_id: r.cluster_id for r in wh.read_table(spark, scratch, "accounts").collect()} == of

    emails: dict = {}
    for u in users.collect():
        if u.email and re.fullmatch(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\n?", u.email):
            day = u.update_date if re.fullmatch(r"\d{4}-\d\d-\d\d", u.update_date or "") else ""
            emails.setdefault(of[u.user_id], []).append((day, u.email.rstrip("\n").lower()))
    latest: dict = {}
    for o in orders.collect():
        if o.order_id not in latest or latest[o.order_id].ingested_at < o.ingested_at:
            latest[o.order_id] = o
    sales: dict = {}
    for o in latest.values():
        if o.user_id in of:
            n, revenue = sales.get(of[o.user_id], (0, 0))
            sales[of[o.user_id]] = n + 1, revenue + (o.total or 0)
    accounts = list(of.values())
    assert got.keys() == set(accounts)
    for cluster, r in got.items():
        assert r.email == max(emails.get(cluster, [("", None)]))[1]
        assert (r.accounts, r.orders, r.revenue) == (accounts.count(cluster), *sales.get(cluster, (0, 0)))


def test_each_value_of_a_customer_is_the_newest_valid_one(spark, scratch):
    # Made-up people: two accounts share a CPF.
    rows = [
        {"user_id": 1, "name": "ana lima", "email": "a@x.com", "cpf": "111.111.111-11", "update_date": "2025-01-02"},
        {"user_id": 2, "name": None, "email": "not an address", "cpf": "11111111111", "update_date": "2025-03-01"},
        {"user_id": 2, "name": "ana souza", "email": "B@x.com\n", "cpf": None, "update_date": "2025-02-30"},
    ]
    users = spark.createDataFrame(rows, RAW_SCHEMAS["user_raw"])
    master = customers.build_customer_master(users, spark.createDataFrame([], RAW_SCHEMAS["order_raw"]), scratch)
    assert [tuple(r) for r in master.collect()] == [(1, 2, "Ana Lima", "a@x.com", "11111111111", 0, 0)]


def test_refused_orders_are_loaded_once(spark, small_dir, scratch):
    warehouse.load_warehouse(spark, small_dir, scratch)
    before = {tuple(r) for r in wh.read_table(spark, scratch, "fato_pedidos").collect()}
    both = t.users(spark, small_dir).unionByName(t.next_users(spark, small_dir))
    tried = warehouse.reload_rejected(both, scratch).collect()
    released = {r.pedido_id for r in tried if r.loaded}
    fact = [tuple(r) for r in wh.read_table(spark, scratch, "fato_pedidos").collect()]
    assert released and len(fact) == len(before) + len(released) and set(fact) >= before
    again = warehouse.reload_rejected(both, scratch)
    assert {r.pedido_id for r in again.collect()} == {r.pedido_id for r in tried} - released and again.filter("loaded").isEmpty()
    assert wh.read_table(spark, scratch, "fato_pedidos").count() == len(fact)
    counts = {r.table_name: (r.loaded_rows, r.rejected_rows) for r in warehouse.load_summary(spark, scratch).collect()}
    assert counts["fato_pedidos"] == (len(fact), len(tried) - len(released)) and counts["dim_tempo"][0] > 0
    assert wh.read_table(spark, scratch, "fato_pedidos").join(wh.read_table(spark, scratch, "dim_usuarios"), "user_id", "left_anti").isEmpty()
