"""Jobs and queries without reference SQL: brute force, round trips, rerun laws."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import pytest
from pyspark.sql import functions as F

from vitrine import queries
from vitrine.functions import parse_day
from vitrine.operators import baskets, cube, identity, orders, quality, sketches, star, timelines, versions
from vitrine.plans import etl, history, incremental, landing, warehouse
from vitrine.schemas import LANDED_LINE, RAW_SCHEMAS
from vitrine.sources import files, landed
from vitrine.sources import tables as t
from vitrine.sources import warehouse as wh
from vitrine.streaming import orders as streams
from conftest import duck_for


def test_identity_clusters_match_union_find(spark, small_dir):
    users = t.users(spark, small_dir)
    got = {r.user_id: (r.cluster_id, r.cluster_size) for r in identity.user_identity_clusters(users).collect()}
    links = identity.identity_links(users).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_ident = {}
    for r in links:
        by_ident.setdefault(r.ident, []).append(r.user_id)
    for ids in by_ident.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    all_ids = {r.user_id for r in users.select("user_id").distinct().collect() if r.user_id is not None}
    groups = {}
    for u in all_ids:
        groups.setdefault(find(u), set()).add(u)
    want = {u: (min(g), len(g)) for g in groups.values() for u in g}
    assert got == want


def test_identity_chain_needs_several_rounds(spark):
    # Made-up users linked in a chain: 5-4 share an e-mail, 4-3 a CPF, 3-2 an e-mail, 2-1 a CPF.
    rows = [
        (5, "a@x.com", None),
        (4, "a@x.com", "111.111.111-11"),
        (3, "b@x.com", "11111111111"),
        (2, "B@X.COM", "222.222.222-22"),
        (1, "c@x.com", "22222222222"),
        (9, "lonely@x.com", "1234"),
    ]
    users = spark.createDataFrame(rows, "user_id bigint, email string, cpf string")
    got = sorted(tuple(r) for r in identity.user_identity_clusters(users).collect())
    assert got == [(1, 1, 5), (2, 1, 5), (3, 1, 5), (4, 1, 5), (5, 1, 5), (9, 9, 1)]


def test_approx_unique_customers_within_five_percent(spark, mid_dir):
    got = {r.month: r.est_customers for r in queries.approx_unique_customers_by_month(spark, mid_dir).collect()}
    sql = (
        "SELECT CAST(date_trunc('month', try_strptime(created_at, '%Y-%m-%d %H:%M')) AS DATE) AS m, "
        "count(DISTINCT user_id) FROM order_raw WHERE regexp_full_match(created_at, "
        "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') AND try_strptime(created_at, '%Y-%m-%d %H:%M') IS NOT NULL "
        "AND user_id IS NOT NULL GROUP BY 1"
    )
    exact = dict(duck_for(mid_dir).sql(sql).fetchall())
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n


def test_approx_percentiles_rank_within_one_percent(spark, mid_dir):
    got = queries.approx_order_total_percentiles(spark, mid_dir).collect()
    sql = (
        "SELECT payment_method, list_sort(list(total)) FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() "
        "OVER (PARTITION BY order_id ORDER BY ingested_at DESC) rn FROM order_raw) WHERE rn = 1) "
        "WHERE total > 0 GROUP BY 1"
    )
    exact = {k: v for k, v in duck_for(mid_dir).sql(sql).fetchall()}
    assert {r.payment_method for r in got} == set(exact)
    for r in got:
        values = exact[r.payment_method]
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_top_products_thresholds(spark, mid_dir):
    got = {r.product_id: r.est_rows for r in queries.approx_top_products(spark, mid_dir).collect()}
    rows = duck_for(mid_dir).sql("SELECT product_id, count(*) FROM order_item_raw GROUP BY 1").fetchall()
    total = sum(n for _, n in rows)
    for pid, n in rows:
        if n >= 0.01 * total:
            assert pid in got and abs(got[pid] - n) <= 0.01 * n
        if n < 0.005 * total:
            assert pid not in got


def test_sketch_on_hot_key_is_exact_share(spark):
    # Made-up lines: product 1 holds a third of them.
    items = spark.createDataFrame([(i, 1 if i % 3 == 0 else 10_000 + i, 1) for i in range(3000)], "order_id long, product_id long, quantity int")
    got = {r.product_id: r.est_rows for r in sketches.approx_top_products(items).collect()}
    assert got == {1: 1000.0}


def test_lake_round_trip(spark, small_dir, scratch):
    lines = t.landed_lines(spark, small_dir)
    lake = f"{scratch}/lake"
    files.lake_land(files.file_contents(lines), lake)
    scanned = {r.file_name: (r.content, r.n_lines) for r in files.lake_scan(spark, lake).collect()}
    original = {}
    for r in lines.collect():
        original.setdefault(r.file_name, []).append((r.line_no, r.line))
    assert set(scanned) == set(original)
    for name, rows in original.items():
        content, n = scanned[name]
        assert content.split("\n")[:-1] == [line for _, line in sorted(rows)]
        assert n == len(rows)
    # Landing again replaces the older copy instead of adding one.
    files.lake_land(files.file_contents(lines), lake)
    assert files.lake_scan(spark, lake).count() == len(original)


def test_landed_parsing_odd_lines(spark):
    # Made-up landed lines: header with BOM, quoting, NA, CRLF, blank, cut short, extra field.
    name = "landing/user_raw/dt=2024-01-01/user_raw_0000001.csv"
    lines = [
        (name, 1, "﻿user_id,name,entry_date,entry_time,update_date,email,cpf\r"),
        (name, 2, '7,"Silva, Ana ""Nina""",2024-01-01,10:00,NA,"ana@example.com",123\r'),
        (name, 3, "\r"),
        (name, 4, '8,"Cut short'),
        (name, 5, "9,a,b,c,d,e,f,g"),
        (name, 6, "x,a,b,c,d,e,f"),
        (name, 7, ",,,,,,"),
    ]
    df = spark.createDataFrame(lines, LANDED_LINE)
    got = {r.line_no: r for r in landed.parse_landed(df, landed.USERS).collect()}
    assert sorted(got) == [2, 4, 5, 6, 7]
    assert got[2].valid and got[2].name == 'Silva, Ana "Nina"' and got[2].update_date is None
    assert got[2].cpf == "123"
    for n in (4, 5, 6, 7):
        assert not got[n].valid and got[n].user_id is None


def test_run_etl_writes_and_reruns_identically(spark, small_dir, scratch):
    first = sorted(tuple(r) for r in etl.run_etl(spark, small_dir, scratch).collect())
    report_files = glob.glob(f"{scratch}/reports/orders_by_status/*.csv")
    assert len(report_files) == 1
    with open(report_files[0], encoding="utf-8") as fh:
        assert fh.readline().strip() == "shipping_status,count"
    second = sorted(tuple(r) for r in etl.run_etl(spark, small_dir, scratch).collect())
    assert first == second
    assert {r[0] for r in first} == set(etl.REPORTS)


def test_load_warehouse_rerun_leaves_tables_unchanged(spark, small_dir, scratch):
    summary = {r.table_name: (r.loaded_rows, r.rejected_rows) for r in warehouse.load_warehouse(spark, small_dir, scratch).collect()}
    assert summary["dim_tempo"][1] == 0
    users = queries.conform_users(spark, small_dir).count()
    assert summary["dim_usuarios"][0] == users
    before = {n: sorted(map(tuple, wh.read_table(spark, scratch, n).collect()), key=repr) for n in warehouse.TABLES}
    warehouse.load_warehouse(spark, small_dir, scratch)
    after = {n: sorted(map(tuple, wh.read_table(spark, scratch, n).collect()), key=repr) for n in warehouse.TABLES}
    assert before == after


def test_load_warehouse_refuses_bad_tables(spark, small_dir, scratch, monkeypatch):
    real = star.calendar_from_orders

    def broken(*args, **kwargs):
        return real(*args, **kwargs).withColumn("trimestre", F.lit(5))

    monkeypatch.setattr(star, "calendar_from_orders", broken)
    with pytest.raises(warehouse.LoadCheckFailed):
        warehouse.load_warehouse(spark, small_dir, scratch)


def test_incremental_second_run_appends_nothing(spark, small_dir, scratch):
    orders = t.orders(spark, small_dir)
    cutoff = dt.datetime(2025, 7, 1)
    appended = incremental.incremental_order_load(spark, orders, cutoff, scratch).count()
    assert appended > 0
    again = incremental.incremental_append(
        spark, orders.filter(F.col("ingested_at") >= F.lit(cutoff)), f"{scratch}/orders", f"{scratch}/delta/again"
    )
    assert again.count() == 0


def test_upsert_law_holds_for_any_cutoff(spark, small_dir, scratch):
    orders = t.orders(spark, small_dir)
    want = sorted(map(tuple, queries.upsert_orders_by_key(spark, small_dir).collect()), key=repr)
    for i, cutoff in enumerate((dt.datetime(2023, 3, 1), dt.datetime(2026, 6, 1))):
        got = incremental.upsert_orders_by_key(spark, orders, cutoff, f"{scratch}/{i}")
        assert sorted(map(tuple, got.collect()), key=repr) == want


def test_daily_refresh_restart_and_repeat(spark, small_dir, scratch, monkeypatch):
    orders = t.orders(spark, small_dir)
    days = incremental.ingestion_days(orders)[:4]
    orders = orders.filter(F.to_date("ingested_at") <= days[-1])
    whole = incremental.daily_order_refresh(spark, orders, f"{scratch}/whole")
    want = sorted(map(tuple, whole.collect()), key=repr)
    root, refresh = f"{scratch}/stopped", incremental.refresh_days

    def failing(spark, orders, root, some):
        if days[2] in some:
            raise RuntimeError("stopped")
        refresh(spark, orders, root, some)

    monkeypatch.setattr(incremental, "refresh_days", failing)
    with pytest.raises(RuntimeError):
        incremental.daily_order_refresh(spark, orders, root)
    assert incremental.finished_days(spark, root) == set(days[:2])
    monkeypatch.undo()
    resumed = incremental.daily_order_refresh(spark, orders, root)
    assert sorted(map(tuple, resumed.collect()), key=repr) == want
    incremental.refresh_days(spark, orders, root, days[:3])
    assert sorted(map(tuple, wh.read_table(spark, root, "orders").collect()), key=repr) == want


def test_etl_starts_from_csv_exports(spark, scratch):
    # Made-up exports: one complete order, and one without a buyer.
    order = {"order_id": 1, "user_id": 7, "total": "12.50", "payment_method": "pix", "created_at": "2024-05-03 10:15", "ingested_at": "2024-05-03 10:20:00"}
    for table, filled in (("user_raw", [{"user_id": 7}]), ("product_raw", [{"product_id": 1}]), ("order_raw", [order, order | {"user_id": ""}])):
        names = RAW_SCHEMAS[table].fieldNames()
        lines = [",".join(names), *(",".join(str(row.get(n, "x")) for n in names) for row in filled)]
        with open(f"{scratch}/{table}.csv", "w") as out:
            out.write("\n".join(lines) + "\n")
    rows = {(r.report, r.grp): r.value for r in etl.run_etl(spark, scratch, f"{scratch}/out", csv=True).collect()}
    assert rows["orders_by_month", "2024-05"] == 1
    assert float(rows["revenue_by_payment", "pix"]) == 12.5


def test_missing_columns_are_refused(spark, small_dir, scratch):
    t.users(spark, small_dir).withColumnRenamed("email", "mail").write.parquet(f"{scratch}/user_raw.parquet")
    with pytest.raises(ValueError, match="email"):
        t.users(spark, scratch)


def test_calendar_reaches_past_the_last_year(spark):
    # A made-up order on the last day that four-digit years can name.
    orders = spark.createDataFrame([("9999-12-31 10:00",)], "created_at string")
    assert star.calendar_from_orders(orders).count() == 61


def test_surrogate_key_does_not_depend_on_partitioning(spark, small_dir):
    clean = queries.clean_orders(spark, small_dir)

    def numbers(df):
        keys = {}
        for r in star.order_surrogate_key(df).collect():
            keys.setdefault((r.order_id, r.ingested_at), set()).add(r.pedido_id)
        return keys

    a = numbers(clean)
    b = numbers(clean.repartition(7, "user_id"))
    # Exact repeats share a key and may swap their numbers, so compare sets.
    assert a == b
    every = sorted(n for ns in a.values() for n in ns)
    assert every == list(range(1, clean.count() + 1))


def test_calendar_ranges(spark):
    assert star.calendar_range(spark, "2018-01-01", "2025-12-31", "pt").count() == 2922
    assert star.calendar_range(spark, "2025-12-31", "2018-01-01").count() == 0
    year = star.calendar_holidays(spark, 2022)
    assert year.count() == 365
    assert year.filter("eh_feriado").count() == 8
    first = year.orderBy("data").first()
    assert (first.dia_da_semana, first.nome_mes) == ("Sábado", "Janeiro")


def test_delivery_model_beats_median(spark, small_dir, scratch):
    predictions = queries.delivery_time_model(spark, small_dir)
    assert predictions.count() > 0
    metrics = glob.glob(os.path.join(spark.conf.get("spark.checkpoint.dir"), "vitrine", "delivery", "*", "metrics"))
    assert metrics
    row = spark.read.parquet(metrics[-1]).first()
    assert row.mae <= 0.9 * row.baseline_mae


def test_user_history_merge_matches_one_shot(spark, small_dir, scratch, monkeypatch):
    users = t.users(spark, small_dir)
    early = parse_day("update_date").isNull() | (parse_day("update_date") < F.lit("2023-06-01").cast("date"))
    root = f"{scratch}/history"
    history.merge_user_history(spark, root, users.filter(early))
    before = sorted(map(tuple, history.read_history(spark, root).collect()), key=repr)
    with monkeypatch.context() as stopped:
        stopped.setattr(wh, "commit", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            history.merge_user_history(spark, root, users)
    assert sorted(map(tuple, history.read_history(spark, root).collect()), key=repr) == before
    want = sorted(map(tuple, versions.user_dimension_history(users).collect()), key=repr)
    for _ in range(2):  # merging the same export again changes nothing
        merged = history.merge_user_history(spark, root, users)
        assert sorted(map(tuple, merged.collect()), key=repr) == want


def test_late_user_versions_are_set_aside(spark, scratch):
    # Made-up users.
    def export(*rows):
        made = [(i, "A", "2024-01-01", "10:00", day, mail, "1") for i, day, mail in rows]
        return spark.createDataFrame(made, RAW_SCHEMAS["user_raw"])

    history.merge_user_history(spark, scratch, export((1, "2024-03-01", "b"), (2, None, "b")))
    merged = history.merge_user_history(spark, scratch, export((1, "2024-03-01", "a"), (1, "2024-02-01", "c"), (1, None, "d"), (2, None, "a"), (3, None, "x")))
    got = sorted((r.user_id, r.version_no, r.email, r.is_current) for r in merged.collect())
    assert got == [(1, 1, "b", False), (1, 2, "a", True), (2, 1, "b", False), (2, 2, "a", True), (3, 1, "x", True)]
    late = spark.read.parquet(f"{scratch}/versions/{wh.current_version(spark, scratch)}/late")
    assert {(r.user_id, r.email) for r in late.collect()} == {(1, "c"), (1, "d")} and late.filter("reason is null").count() == 0


def test_demand_forecast_beats_the_last_quarter(spark, mid_dir):
    before = set(glob.glob(os.path.join(spark.conf.get("spark.checkpoint.dir"), "vitrine", "demand", "*")))
    forecast = queries.product_demand_forecast(spark, mid_dir)
    assert forecast.count() == t.products(spark, mid_dir).select("product_id").distinct().count()
    (run,) = set(glob.glob(os.path.join(spark.conf.get("spark.checkpoint.dir"), "vitrine", "demand", "*"))) - before
    row = spark.read.parquet(f"{run}/metrics").first()
    assert row.mae <= 0.95 * row.baseline_mae


def test_forbidden_fact_rows_are_rejected(spark, scratch):
    # Made-up exports: a good order, one with an impossible creation time, and one of an unknown user.
    user = (7, "Ana Silva", "2024-01-01", "10:00", "2024-01-02", "ana@example.com", "12345678901")
    spark.createDataFrame([user], RAW_SCHEMAS["user_raw"]).write.parquet(f"{scratch}/user_raw.parquet")
    spark.createDataFrame([], RAW_SCHEMAS["product_raw"]).write.parquet(f"{scratch}/product_raw.parquet")
    day, now = "2024-05-03 10:15", dt.datetime(2024, 5, 4)
    orders = [(i, u, c, "x", decimal.Decimal(5), "paid", "pix", day, "delivered", day, day, day, day, now) for i, u, c in ((1, 7, day), (2, 7, "2024-02-30 10:15"), (3, 8, day))]
    spark.createDataFrame(orders, RAW_SCHEMAS["order_raw"]).write.parquet(f"{scratch}/order_raw.parquet")
    got = {r.table_name: (r.loaded_rows, r.rejected_rows) for r in warehouse.load_warehouse(spark, scratch, f"{scratch}/w").collect()}
    assert got["fato_pedidos"] == (1, 2)


def test_calendar_dates_must_be_unique(spark):
    calendar = star.calendar_range(spark, "2024-01-01", "2024-01-02")
    twice = calendar.unionByName(calendar.limit(1).withColumn("tempo_id", F.lit(9).cast("long")))
    empty = {n: spark.createDataFrame([], s) for n, s in warehouse.SCHEMAS.items()}
    found = quality.warehouse_violations(empty["dim_usuarios"], empty["dim_produtos"], twice, empty["fato_pedidos"]).collect()
    assert [r.detail for r in found] == ["dim_tempo.data.2024-01-01"]


def test_an_empty_lake_has_no_files(spark, scratch):
    files.lake_land(files.file_contents(spark.createDataFrame([], LANDED_LINE)), f"{scratch}/lake")
    assert files.lake_scan(spark, f"{scratch}/lake").count() == 0
    assert files.lake_scan(spark, f"{scratch}/none").count() == 0


def test_emails_with_a_final_newline_link_users(spark):
    # Made-up addresses.
    rows = [(1, "a@x.com\n", None), (2, "A@x.com", None), (3, "a@x.com\n\n", None)]
    users = spark.createDataFrame(rows, "user_id bigint, email string, cpf string")
    assert {r.user_id: r.cluster_id for r in identity.user_identity_clusters(users).collect()} == {1: 1, 2: 1, 3: 3}


def test_products_of_a_large_order_all_meet(spark):
    # Made-up lines: one order with 60 products, dealt to several parts, and a small one.
    lines = [(1, p, 1) for p in range(60)] * 2 + [(2, 3, None), (2, 5, 0), (None, 3, 1), (3, None, 1)]
    items = spark.createDataFrame(lines, RAW_SCHEMAS["order_item_raw"])
    got = {(r.product_id, r.position): (r.companion_id, r.orders_together, r.share) for r in baskets.products_bought_together(items, large=7).collect()}
    assert len(got) == 300 and got[3, 1] == (5, 2, 1.0) and got[3, 2] == (0, 1, 0.5) and got[9, 5] == (4, 1, 1.0)


def test_restatements_follow_late_and_changed_orders(spark):
    # Made-up versions: order 1 is paid in February and refunded in April; order 2 arrives late.
    made = [(1, "2024-01-05 10:00", 10, "pending", "2024-01-06"), (1, "2024-01-05 10:00", 10, "Paid ", "2024-02-01"), (1, "2024-01-05 10:00", 10, "refunded", "2024-04-02"), (2, "2024-01-07 10:00", 5, "paid", "2024-03-01"), (3, "n/a", 1, "paid", "2024-05-01")]
    rows = [dict(order_id=i, created_at=c, total=decimal.Decimal(x), payment_status=s, ingested_at=dt.datetime.fromisoformat(at)) for i, c, x, s, at in made]
    got = timelines.monthly_revenue_restatements(spark.createDataFrame(rows, RAW_SCHEMAS["order_raw"]))
    assert [(r.close_date.month, r.orders, r.paid_orders, int(r.paid_revenue), int(r.change)) for r in got.orderBy("close_date").collect()] == [
        (2, 1, 0, 0, 0), (3, 1, 1, 10, 10), (4, 2, 2, 15, 5), (5, 2, 1, 5, -10)
    ]


def landed_orders():
    """Made-up lines of a landed order file: two complete orders, one unpaid, a short line and a missing one."""
    name, day = "landing/pedidos_raw/dt=2024-05-03/pedidos_raw_0000001.csv", "2024-05-03 10:15"
    header = ",".join(f.name for f in landed.ORDERS.schema)
    whole = f'7,{day},"mouse, ""red""",12.50,paid,pix,{day},delivered,{day},{day},{day},{day}'
    lines = ["\ufeff" + header, whole, whole.replace("12.50", "7.25") + "\r", whole.replace("pix," + day, "pix,NA"), "7," + day, None, whole.replace("12.50", "1.234")]
    return [(name, i, line) for i, line in enumerate(lines, 1)]


def test_landed_order_lines_are_parsed(spark, scratch):
    lines = spark.createDataFrame(landed_orders(), LANDED_LINE)
    got = {r.line_no: r for r in landing.ingest_landed(spark, lines, "pedidos_raw", f"{scratch}/batch").collect()}
    assert {n: r.valid for n, r in got.items()} == {2: True, 3: True, 4: True, 5: False, 7: False}
    assert (got[2]["items"], got[2].total, got[3].total, got[4].payment_date) == ('mouse, "red"', decimal.Decimal("12.50"), decimal.Decimal("7.25"), None)
    files.lake_land(files.file_contents(lines), f"{scratch}/lake")
    streams.start_landed_orders(streams.read_landed_files(spark, f"{scratch}/lake"), f"{scratch}/stream").awaitTermination()
    assert {r.line_no: r for r in streams.landed_orders(spark, f"{scratch}/stream").select(got[2].__fields__).collect()} == got


def test_daily_batch_from_landed_orders(spark, scratch):
    lines = spark.createDataFrame(landed_orders(), LANDED_LINE)
    for _ in range(2):  # a rerun replaces all outputs
        rows = {(r.report, r.grp): float(r.value) for r in etl.run_etl_from_csv(spark, lines, scratch).collect()}
        assert rows == {
            ("orders_by_month", "2024-05"): 2, ("revenue_by_payment", "pix"): 19.75, ("orders_by_status", "delivered"): 2,
            ("cleaned_rows", "users"): 0, ("cleaned_rows", "products"): 0, ("cleaned_rows", "orders"): 2,
        }
    aside = spark.read.parquet(f"{scratch}/landed/pedidos_raw").filter("rejected = 'true'")
    assert sorted(r.line_no for r in aside.collect()) == [5, 7] and aside.filter("line is null").isEmpty()


def test_orders_of_a_product_are_counted_without_holding_them(spark):
    sold = [(1, 7, 1), (1, 7, 2), (1, 8, None), (2, 7, 3), (3, 7, 9), (None, 7, 9)]
    items = spark.createDataFrame(sold, "order_id long, product_id long, quantity long")
    arrived = dt.datetime(2024, 3, 1)
    made = [(1, "2024-01-05 10:00", arrived), (1, "2024-02-05 10:00", arrived + dt.timedelta(1)), (2, "2024-02-07 10:00", arrived), (3, "bad", arrived)]
    units = orders.units_by_product_month(items, spark.createDataFrame(made, "order_id long, created_at string, ingested_at timestamp_ntz"))
    february = dt.date(2024, 2, 1)
    assert sorted(map(tuple, units.collect())) == [(7, february, 6, 2), (8, february, None, 1)]
    assert "distinct" not in units._jdf.queryExecution().analyzed().toString().lower()


def test_sales_cube_counts_buyers_without_expanding_them(spark):
    columns = "pedido_id string, user_id string, product_id string, created_at date, payment_method string, items int, total decimal(20,2)"
    may, june, later = dt.date(2023, 5, 1), dt.date(2023, 6, 1), dt.date(2024, 1, 1)
    rows = [("1", "a", "x", may, "pix", 1), ("1", "a", "y", may, "pix", 2), ("2", "a", "x", june, "pix", 1), ("3", "b", "x", later, "card", 4), ("4", "a", "x", later, "pix", 1)]
    lines = spark.createDataFrame([(*r, decimal.Decimal(r[-1])) for r in rows], columns)
    sales = cube.sales_cube(lines, spark.createDataFrame([("x", 10.0), ("y", 90.0)], "product_id string, price double"))
    got = {tuple(r)[:4]: (r.order_lines, r.units, r.orders, r.buyers) for r in sales.collect()}
    assert got[None, None, None, None] == (5, 9, 4, 2)
    assert got[2023, None, None, None] == got[2023, 2, None, "pix"] == (3, 4, 2, 1)
    assert got[None, None, "Low", None] == (4, 7, 4, 2)
    assert got[2024, 1, None, None] == (2, 5, 2, 2)
    # A row for each buyer and subtotal would have to be held by the tasks.
    plan = sales._jdf.queryExecution().optimizedPlan().toString()
    assert not [x for x in plan.splitlines() if "Expand" in x and "user_id" in x]
