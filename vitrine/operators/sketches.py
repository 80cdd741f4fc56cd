"""Approximate aggregates: distinct buyers, total percentiles, frequent products.

* Distinct buyers use HyperLogLog++ (``approx_count_distinct``): a fixed-size
  register array per group, merged across tasks, so the shuffle carries a
  few kilobytes per month whatever the number of buyers.
* Percentiles use Spark's Greenwald-Khanna summaries
  (``percentile_approx``), again merged per group.
* Frequent products are counted exactly: the per-product count is a
  map-side-combined aggregate whose shuffle is one row per product and task,
  smaller than any sketch worth keeping; the line total comes from a scalar
  subquery, not a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import month_start, parse_minute_time
from vitrine.operators.versions import latest_orders


def approx_unique_customers_by_month(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers per creation month (relative standard error ``rsd``)."""
    month = month_start(parse_minute_time("created_at"))
    return (
        orders.select(month.alias("month"), "user_id")
        .filter(F.col("month").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("month")
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("est_customers"))
    )


def approx_order_total_percentiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of positive latest totals per payment method.

    Each percentile is a total from the group whose rank is within
    n / ``accuracy`` of the exact rank.
    """
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    return (
        latest_orders(orders)
        .filter(F.col("total") > 0)
        .groupBy("payment_method")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("p"))
        .select(
            "payment_method",
            "n",
            F.col("p")[0].cast("decimal(10,2)").alias("p50"),
            F.col("p")[1].cast("decimal(10,2)").alias("p90"),
            F.col("p")[2].cast("decimal(10,2)").alias("p99"),
        )
    )


def approx_top_products(items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of all order lines, with their line counts."""
    total = items.agg(F.count(F.lit(1))).scalar()
    return (
        items.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= F.lit(min_share) * total)
        .select("product_id", F.col("n").cast("double").alias("est_rows"))
    )
