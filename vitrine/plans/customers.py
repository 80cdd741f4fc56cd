"""The customer master: one record for each real customer, over all of their accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import clean_cpf, parse_day, title_case
from vitrine.operators.identity import identity_email, user_identity_clusters
from vitrine.operators.versions import latest_orders
from vitrine.sources import warehouse as wh


def _newest(value: Column) -> Column:
    """The value with the latest update date (none is oldest), of several the greatest; NULLs don't count."""
    return F.max(F.when(value.isNotNull(), F.struct(parse_day("update_date").alias("day"), value.alias("value"))))["value"]


def build_customer_master(users: DataFrame, orders: DataFrame, root: str) -> DataFrame:
    """Publish the tables ``accounts`` and ``customers`` under ``root`` together; returns the customers.

    ``accounts`` leads from every user_id to its customer: users who share an
    e-mail address or CPF, also by way of others, are one. A customer's name,
    e-mail and CPF are each the newest valid one of all their accounts. Orders
    count at their latest version.
    """
    spark, version = users.sparkSession, wh.new_version()
    wh.stage_tables(root, version, {"accounts": user_identity_clusters(users)})
    accounts = spark.read.parquet(f"{root}/versions/{version}/accounts")

    # Both exports are reduced to a row for each account or customer before they meet.
    records = users.join(accounts, "user_id").groupBy("cluster_id").agg(
        F.max("cluster_size").alias("accounts"),
        _newest(title_case("name")).alias("name"),
        _newest(identity_email("email")).alias("email"),
        _newest(clean_cpf("cpf")).alias("cpf"),
    )
    by_account = latest_orders(orders).groupBy("user_id").agg(F.count("*").alias("orders"), F.sum("total").alias("revenue"))
    sales = by_account.join(accounts, "user_id").groupBy("cluster_id").agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    customers = records.join(sales, "cluster_id", "left").withColumns(
        {"orders": F.coalesce("orders", F.lit(0)), "revenue": F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)")}
    )
    wh.stage_tables(root, version, {"customers": customers})
    wh.commit(spark, root, version)
    return wh.read_table(spark, root, "customers")
