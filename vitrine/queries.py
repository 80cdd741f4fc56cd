"""Every query of the library as a function of (spark, folder).

``folder`` holds the raw exports as ``<name>.parquet``. Each function reads
the tables it needs with their declared schemas and returns a lazy
DataFrame; nothing is collected. Jobs that write output put it in a fresh
folder under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.times import parse_minute_time
from vitrine.operators import baskets, cleaning, cube, identity, orders, quality, reports, sketches, staging, star, timelines, versions
from vitrine.plans import customers, delivery, demand, etl, history, incremental, landing, models, retention, warehouse
from vitrine.schemas import TEXT_BOUNDS
from vitrine.session import new_run_dir
from vitrine.sources import files
from vitrine.sources import tables as t
from vitrine.streaming import orders as streams

AS_OF = dt.date(2026, 1, 1)

# Cleaning.


def drop_incomplete_orders(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_incomplete(t.orders(spark, folder))


def title_case_names(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.title_case_names(t.users(spark, folder))


def sentence_case_text(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.sentence_case_text(t.products(spark, folder))


def validate_emails(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.validate_emails(t.users(spark, folder))


def normalize_cpf(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.normalize_cpf(t.users(spark, folder))


def coerce_date_columns(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.order_times(t.orders(spark, folder))


def _clean_users(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_users(t.users(spark, folder))


def _clean_products(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_products(t.products(spark, folder))


def _clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_orders(t.orders(spark, folder))


def _stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def clean_users(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned users, written as the processed users table."""
    return _stored(_clean_users(spark, folder), f"{new_run_dir(spark, 'processed')}/users")


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned products, written as the processed products table."""
    return _stored(_clean_products(spark, folder), f"{new_run_dir(spark, 'processed')}/products")


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned orders, written as the processed orders table."""
    return _stored(_clean_orders(spark, folder), f"{new_run_dir(spark, 'processed')}/orders")


# Versions.


def latest_user_records(spark: SparkSession, folder: str) -> DataFrame:
    return versions.latest_user_records(t.users(spark, folder))


def user_dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    """The export merged into a fresh user history table (closed versions append-only)."""
    return history.merge_user_history(spark, new_run_dir(spark, "history"), t.users(spark, folder))


def user_history_two_exports(spark: SparkSession, folder: str) -> DataFrame:
    """The history after the next user export is merged into that of the first."""
    root = new_run_dir(spark, "history")
    history.merge_user_history(spark, root, t.users(spark, folder))
    return history.merge_user_history(spark, root, t.next_users(spark, folder))


# Order analytics.


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    return orders.customer_order_summary(t.orders(spark, folder))


def order_total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return orders.order_total_reconciliation(
        t.orders(spark, folder), t.order_items(spark, folder), t.products(spark, folder)
    )


def explode_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return orders.explode_order_items(t.orders(spark, folder), t.products(spark, folder))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return orders.customer_cohorts(t.orders(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.products_bought_together(t.order_items(spark, folder))


def orders_with_buyer_version(spark: SparkSession, folder: str) -> DataFrame:
    return timelines.orders_with_buyer_version(t.orders(spark, folder), versions.user_dimension_history(t.users(spark, folder)))


def monthly_revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return timelines.monthly_revenue_restatements(t.orders(spark, folder))


def units_by_product_month(spark: SparkSession, folder: str) -> DataFrame:
    return orders.units_by_product_month(t.order_items(spark, folder), t.orders(spark, folder))


def shipping_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    return orders.shipping_lead_times(t.orders(spark, folder))


def order_status_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return orders.order_status_funnel(t.orders(spark, folder))


# Staging models and marts.


def stg_users(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_users(t.users(spark, folder))


def stg_users_lenient(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_users_lenient(t.users(spark, folder))


def stg_products(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_products(t.products(spark, folder))


def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_orders(t.orders(spark, folder))


def dim_users(spark: SparkSession, folder: str) -> DataFrame:
    return staging.dim_users(staging.stg_users(t.users(spark, folder)), AS_OF)


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    return staging.dim_products(staging.stg_products(t.products(spark, folder)))


def fct_orders(spark: SparkSession, folder: str) -> DataFrame:
    return staging.fct_orders(
        staging.stg_orders(t.orders(spark, folder)),
        staging.dim_users(staging.stg_users(t.users(spark, folder)), AS_OF),
    )


def _orders_and_users(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Staged orders under the order mart's column names, and the user mart to be joined."""
    orders = staging.stg_orders(t.orders(spark, folder))
    return orders.withColumnsRenamed({"created_at": "order_date", "total": "order_total"}), dim_users(spark, folder)


def rpt_monthly_orders(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rpt_monthly_orders(*_orders_and_users(spark, folder))


def rpt_payment_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rpt_payment_revenue(*_orders_and_users(spark, folder))


def rpt_shipping_status(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rpt_shipping_status(*_orders_and_users(spark, folder))


# Batch-job reports and raw reports.


def orders_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.orders_by_month(_clean_orders(spark, folder))


def revenue_by_payment(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_payment(_clean_orders(spark, folder))


def orders_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return reports.orders_by_status(_clean_orders(spark, folder))


def raw_orders_by_year_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.raw_orders_by_year_month(t.orders(spark, folder))


def raw_revenue_by_payment(spark: SparkSession, folder: str) -> DataFrame:
    return reports.raw_revenue_by_payment(t.orders(spark, folder))


def best_selling_product(spark: SparkSession, folder: str) -> DataFrame:
    return reports.best_selling_product(t.products(spark, folder), t.order_items(spark, folder))


def avg_ticket_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_ticket_by_customer(t.orders(spark, folder), t.users(spark, folder))


def raw_orders_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return reports.raw_orders_by_status(t.orders(spark, folder))


# Star schema.


def _conform_users(spark: SparkSession, folder: str) -> DataFrame:
    return star.conform_users(_clean_users(spark, folder))


def _conform_products(spark: SparkSession, folder: str) -> DataFrame:
    return star.conform_products(_clean_products(spark, folder))


def _build_order_fact(spark: SparkSession, folder: str) -> DataFrame:
    return star.build_order_fact(_clean_orders(spark, folder))


def _unnumbered_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The fact's own columns for reports, which need neither its serial key nor the sort behind it."""
    created = parse_minute_time("created_at").alias("created_at")
    return _clean_orders(spark, folder).select("user_id", created, "total", "payment_method", "shipping_status")


def conform_users(spark: SparkSession, folder: str) -> DataFrame:
    """The user dimension, loaded as dim_usuarios; rejected rows go to a rejects table."""
    run = new_run_dir(spark, "dimensions")
    dim, rejected = star.conform_users_split(_clean_users(spark, folder))
    rejected.write.mode("overwrite").parquet(f"{run}/rejects/dim_usuarios")
    return _stored(dim, f"{run}/dim_usuarios")


def conform_products(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension, loaded as dim_produtos; rejected rows go to a rejects table."""
    run = new_run_dir(spark, "dimensions")
    dim, rejected = star.conform_products_split(_clean_products(spark, folder))
    rejected.write.mode("overwrite").parquet(f"{run}/rejects/dim_produtos")
    return _stored(dim, f"{run}/dim_produtos")


def calendar_from_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar, loaded as dim_tempo unless that table is already populated."""
    return star.load_calendar(spark, _clean_orders(spark, folder), f"{new_run_dir(spark, 'calendar')}/dim_tempo")


def date_key_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return star.date_key_lookup(_clean_orders(spark, folder))


def order_surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    return star.order_surrogate_key(_clean_orders(spark, folder))


def build_order_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The order fact, loaded as fato_pedidos."""
    return _stored(_build_order_fact(spark, folder), f"{new_run_dir(spark, 'fact')}/fato_pedidos")


def order_line_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The fact with a row for each order line; rejected lines stay beside it with a reason."""
    path = f"{new_run_dir(spark, 'order-lines')}/fato_pedidos"
    calendar = star.calendar_from_orders(_clean_orders(spark, folder))
    dimensions = _conform_users(spark, folder), _conform_products(spark, folder), calendar
    lines = star.order_lines(t.orders(spark, folder), t.order_items(spark, folder), *dimensions)
    lines.withColumn("rejected", F.col("reason").isNotNull()).write.partitionBy("rejected").parquet(path)
    return spark.read.schema(lines.schema.add("rejected", "boolean")).parquet(path).filter("not rejected").drop("rejected", "reason")


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by period, price tier and payment method with every subtotal."""
    return cube.sales_cube(order_line_fact(spark, folder), _conform_products(spark, folder))


def load_audit_counts(spark: SparkSession, folder: str) -> DataFrame:
    clean = _clean_orders(spark, folder)
    calendar = star.calendar_from_orders(clean)
    return star.load_audit_counts(
        _conform_users(spark, folder),
        _conform_products(spark, folder),
        calendar,
        clean,  # the fact has a row for each cleaned order
    )


def top_users_by_orders(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_users_by_orders(_conform_users(spark, folder), _unnumbered_fact(spark, folder))


def units_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return reports.units_by_product(_conform_products(spark, folder), t.order_items(spark, folder))


def sales_by_calendar(spark: SparkSession, folder: str) -> DataFrame:
    clean = _clean_orders(spark, folder)
    calendar = star.calendar_from_orders(clean)
    return reports.sales_by_calendar(calendar, star.attach_date_key(clean, calendar).select("tempo_id", "total"))


def fact_orders_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fact_orders_by_status(_unnumbered_fact(spark, folder))


def fact_revenue_by_payment(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fact_revenue_by_payment(_unnumbered_fact(spark, folder))


# Quality checks.


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(
        {
            "user_raw": t.users(spark, folder),
            "product_raw": t.products(spark, folder),
            "order_raw": t.orders(spark, folder),
        }
    )


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique(
        {
            "user_raw": (t.users(spark, folder), "user_id"),
            "product_raw": (t.products(spark, folder), "product_id"),
            "order_raw": (t.orders(spark, folder), "order_id"),
        }
    )


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_foreign_keys(
        t.users(spark, folder), t.products(spark, folder), t.orders(spark, folder), t.order_items(spark, folder)
    )


def check_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_ranges(star.calendar_from_orders(_clean_orders(spark, folder)))


def check_type_bounds(spark: SparkSession, folder: str) -> DataFrame:
    tables = {
        "user_raw": t.users(spark, folder),
        "product_raw": t.products(spark, folder),
        "order_raw": t.orders(spark, folder),
    }
    return quality.check_type_bounds(tables, TEXT_BOUNDS)


# Landing area and lake.


def ingest_landed_users(spark: SparkSession, folder: str) -> DataFrame:
    return landing.ingest_landed(spark, t.landed_lines(spark, folder), "user_raw", new_run_dir(spark, "ingest"))


def ingest_landed_products(spark: SparkSession, folder: str) -> DataFrame:
    return landing.ingest_landed(
        spark, t.landed_lines(spark, folder), "produtos_raw", new_run_dir(spark, "ingest")
    )


def ingest_landed_orders(spark: SparkSession, folder: str) -> DataFrame:
    return landing.ingest_landed(
        spark, t.landed_lines(spark, folder), "pedidos_raw", new_run_dir(spark, "ingest")
    )


def lake_land_and_scan(spark: SparkSession, folder: str) -> DataFrame:
    lake = f"{new_run_dir(spark, 'lake')}/landing"
    files.lake_land(files.file_contents(t.landed_lines(spark, folder)), lake)
    return files.lake_scan(spark, lake)


# End-to-end jobs.


def run_etl(spark: SparkSession, folder: str) -> DataFrame:
    return etl.run_etl(spark, folder, new_run_dir(spark, "etl"))


def run_etl_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The daily batch from the landed CSV files to the reports."""
    return etl.run_etl_from_csv(spark, t.landed_lines(spark, folder), new_run_dir(spark, "etl-csv"))


def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.load_warehouse(spark, folder, new_run_dir(spark, "warehouse"))


def reload_rejected_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The fact rows that the warehouse load refused, tried again with the next user export."""
    root = new_run_dir(spark, "warehouse")
    warehouse.load_warehouse(spark, folder, root)
    return warehouse.reload_rejected(t.users(spark, folder).unionByName(t.next_users(spark, folder)), root)


def build_and_test_models(spark: SparkSession, folder: str) -> DataFrame:
    return models.build_and_test_models(spark, folder, new_run_dir(spark, "models"), AS_OF)


CUTOFF = dt.datetime(2025, 7, 1)


def incremental_order_load(spark: SparkSession, folder: str) -> DataFrame:
    return incremental.incremental_order_load(
        spark, t.orders(spark, folder), CUTOFF, new_run_dir(spark, "incremental")
    )


def upsert_orders_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return incremental.upsert_orders_by_key(spark, t.orders(spark, folder), CUTOFF, new_run_dir(spark, "upsert"))


def daily_order_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return incremental.daily_order_refresh(spark, t.orders(spark, folder), new_run_dir(spark, "daily"))


# Identity, sketches and the delivery model.


def user_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return identity.user_identity_clusters(t.users(spark, folder))


def customer_master(spark: SparkSession, folder: str) -> DataFrame:
    """One record for each real customer, with the orders of all their accounts."""
    return customers.build_customer_master(t.users(spark, folder), t.orders(spark, folder), new_run_dir(spark, "customers"))


def approx_unique_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_unique_customers_by_month(t.orders(spark, folder))


def approx_order_total_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_order_total_percentiles(t.orders(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_top_products(t.order_items(spark, folder))


def delivery_time_model(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.delivery_time_model(
        spark, t.orders(spark, folder), t.order_items(spark, folder), new_run_dir(spark, "delivery")
    )


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Units that each catalog product sells from October to December 2025, forecast from the months before."""
    monthly = units_by_product_month(spark, folder).select("product_id", "month", "units")
    return demand.product_demand_forecast(spark, t.products(spark, folder), monthly, new_run_dir(spark, "demand"), dt.date(2025, 10, 1))


def repeat_purchase_model(spark: SparkSession, folder: str) -> DataFrame:
    """Which buyers will order from October to December 2025, learned from the orders before."""
    return retention.repeat_purchase_model(spark, t.orders(spark, folder), new_run_dir(spark, "retention"), dt.date(2025, 10, 1))


def stream_landed_orders(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "stream_landed")
    lines = t.landed_lines(spark, folder).filter(F.col("file_name").contains("/pedidos_raw/"))
    files.lake_land(files.file_contents(lines), f"{run}/lake")
    streams.start_landed_orders(streams.read_landed_files(spark, f"{run}/lake"), f"{run}/ingest").awaitTermination()
    return streams.landed_orders(spark, f"{run}/ingest")


# Order streams, over a stored export that is replayed in the order of arrival.


def _order_state(spark: SparkSession, folder: str, stop: dt.datetime | None = None) -> DataFrame:
    """Current orders after the stream, which with ``stop`` ends before that arrival time and is started again."""
    run, orders = new_run_dir(spark, "stream-orders"), t.orders(spark, folder)
    before = F.col("ingested_at") < F.lit(stop).cast("timestamp_ntz")
    for part in [orders] if stop is None else [orders.filter(before), orders.filter(~before)]:
        streams.replay_orders(part, f"{run}/arrivals")
        streams.start_order_state(streams.read_order_stream(spark, f"{run}/arrivals"), f"{run}/state").awaitTermination()
        state = streams.order_state(spark, f"{run}/state")
    return state


def stream_order_state(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every order, kept by a stream."""
    return _order_state(spark, folder).drop("received_rows")


def stream_order_state_restart(spark: SparkSession, folder: str) -> DataFrame:
    """The same with the number of received rows, from a stream that is stopped at the start of 2025 and resumed."""
    return _order_state(spark, folder, dt.datetime(2025, 1, 1))


def stream_shipping_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders by their current shipping status, kept by a stream."""
    return streams.shipping_status_counts(_order_state(spark, folder))


def stream_monthly_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders by creation month without rows that arrive over 7 days late, kept by a stream."""
    run = new_run_dir(spark, "stream-months")
    streams.replay_orders(t.orders(spark, folder), f"{run}/arrivals")
    streams.start_monthly_orders(streams.read_order_stream(spark, f"{run}/arrivals"), f"{run}/months").awaitTermination()
    return streams.monthly_orders(spark, f"{run}/months")


def stream_stalled_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for open orders without an update for a week, raised by a stream."""
    run = new_run_dir(spark, "stream-stalled")
    streams.replay_orders(t.orders(spark, folder), f"{run}/arrivals")
    streams.start_stalled_orders(streams.read_order_stream(spark, f"{run}/arrivals"), f"{run}/stalled").awaitTermination()
    return streams.stalled_order_alerts(spark, f"{run}/stalled")
