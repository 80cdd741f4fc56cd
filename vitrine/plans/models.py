"""Building the staging views and mart tables, then running their data tests.

Staging models are published as session views; marts are written as Parquet
tables and the tests read the written marts. Every test is one aggregate
per table, and all results come back as one DataFrame that is also written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import reports, staging
from vitrine.sources import tables

# Declared tests: (model, column, rule), in the order they are reported.
TESTS = (
    ("user_raw", "user_id", "unique"),
    ("user_raw", "user_id", "not_null"),
    ("product_raw", "product_id", "unique"),
    ("product_raw", "product_id", "not_null"),
    ("order_raw", "user_id", "not_null"),
    ("dim_users", "user_id", "unique"),
    ("dim_users", "user_id", "not_null"),
    ("dim_users", "email", "not_null"),
    ("dim_products", "product_id", "unique"),
    ("dim_products", "product_id", "not_null"),
    ("fct_orders", "user_id", "not_null"),
    ("fct_orders", "order_total", "not_null"),
)


def test_failures(model: str, df: DataFrame, column: str, rule: str) -> DataFrame:
    """One row (model, column_name, rule, failures, passed) for one test."""
    if rule == "not_null":
        failures = df.agg(F.count_if(F.col(column).isNull()).alias("failures"))
    else:
        failures = (
            df.filter(F.col(column).isNotNull())
            .groupBy(column)
            .agg(F.count(F.lit(1)).alias("n"))
            .agg(F.count_if(F.col("n") > 1).alias("failures"))
        )
    return failures.select(
        F.lit(model).alias("model"),
        F.lit(column).alias("column_name"),
        F.lit(rule).alias("rule"),
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def build_and_test_models(
    spark: SparkSession, source: str, out_dir: str, as_of: dt.date | None = None
) -> DataFrame:
    """Build the nine models from the exports in ``source`` and run the twelve tests.

    Staging views: ``stg_users``, ``stg_products``, ``stg_orders``. Mart tables
    under ``out_dir/marts``. Test results are written to ``out_dir/tests``
    and returned.
    """
    users, products, orders = (
        tables.users(spark, source),
        tables.products(spark, source),
        tables.orders(spark, source),
    )
    views = {
        "stg_users": staging.stg_users(users),
        "stg_products": staging.stg_products(products),
        "stg_orders": staging.stg_orders(orders),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    marts_dir = f"{out_dir}/marts"

    def publish(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{marts_dir}/{name}")
        return spark.read.parquet(f"{marts_dir}/{name}")

    dim_users = publish("dim_users", staging.dim_users(spark.table("stg_users"), as_of))
    dim_products = publish("dim_products", staging.dim_products(spark.table("stg_products")))
    fct = publish("fct_orders", staging.fct_orders(spark.table("stg_orders"), dim_users))
    publish("rpt_monthly_orders", reports.rpt_monthly_orders(fct))
    publish("rpt_payment_revenue", reports.rpt_payment_revenue(fct))
    publish("rpt_shipping_status", reports.rpt_shipping_status(fct))

    models = {
        "user_raw": users,
        "product_raw": products,
        "order_raw": orders,
        "dim_users": dim_users,
        "dim_products": dim_products,
        "fct_orders": fct,
    }
    results = [test_failures(m, models[m], c, r) for m, c, r in TESTS]
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    out.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/tests")
    return spark.read.parquet(f"{out_dir}/tests")


# Reference SQL (DuckDB) for the tests.


def _test_sql(model: str, source: str, column: str, rule: str) -> str:
    if rule == "not_null":
        fail = f"(SELECT count(*) FROM {source} WHERE {column} IS NULL)"
    else:
        fail = (
            f"(SELECT count(*) FROM (SELECT {column} FROM {source} WHERE {column} IS NOT NULL "
            f"GROUP BY {column} HAVING count(*) > 1))"
        )
    return (
        f"SELECT '{model}' AS model, '{column}' AS column_name, '{rule}' AS rule, "
        f"{fail} AS failures, {fail} = 0 AS passed"
    )


_SOURCES = {
    "user_raw": "user_raw",
    "product_raw": "product_raw",
    "order_raw": "order_raw",
    "dim_users": f"({staging.DIM_USERS_SQL})",
    "dim_products": f"({staging.DIM_PRODUCTS_SQL})",
    "fct_orders": f"({staging.FCT_ORDERS_SQL})",
}

BUILD_AND_TEST_MODELS_SQL = " UNION ALL ".join(_test_sql(m, _SOURCES[m], c, r) for m, c, r in TESTS)
