"""Order analytics over each order's latest version.

Buyer summaries, reconciliation against line items, item-list parsing,
monthly product sales, delivery lead times and the fulfilment funnel.
Line items (the largest table) are always reduced per key before they meet
another table, and joins with the catalog let adaptive execution pick a
broadcast from the measured size of the catalog side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import month_start, norm_status, parse_minute_time, trim_space
from vitrine.functions import sql_fragments as q
from vitrine.operators.versions import latest_orders


def customer_order_summary(orders: DataFrame) -> DataFrame:
    """Per buyer: orders, revenue, first and last order time, delivered orders."""
    created = parse_minute_time("created_at")
    return (
        latest_orders(orders)
        .filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("total").alias("revenue"),
            F.min(created).alias("first_order_at"),
            F.max(created).alias("last_order_at"),
            F.count_if(norm_status("shipping_status") == "delivered").alias("delivered_orders"),
        )
    )


def catalog_prices(products: DataFrame) -> DataFrame:
    """product_id and its price when the catalog gives exactly one distinct price."""
    return (
        products.filter(F.col("price").isNotNull())
        .groupBy("product_id")
        .agg(F.min("price").alias("lo"), F.max("price").alias("hi"))
        .filter(F.col("lo") == F.col("hi"))
        .select("product_id", F.col("lo").alias("price"))
    )


def order_total_reconciliation(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Stated total against the line items valued at catalog prices, per order.

    items_amount is NULL when any of the order's lines has no quantity or an
    unpriced product.
    """
    amount = F.col("quantity") * F.col("price")
    per_order = (
        items.join(catalog_prices(products), "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.sum(amount).alias("amount"),
            F.count_if(amount.isNull()).alias("unknown"),
        )
        .select(
            "order_id",
            F.when(F.col("unknown") == 0, F.col("amount")).cast("decimal(20,2)").alias("items_amount"),
        )
    )
    diff = (F.col("total") - F.col("items_amount")).cast("decimal(21,2)")
    return (
        latest_orders(orders)
        .select("order_id", "total")
        .join(per_order, "order_id")
        .select(
            "order_id",
            "total",
            "items_amount",
            diff.alias("difference"),
            (diff == 0).alias("matches"),
        )
    )


def product_name_keys(products: DataFrame) -> DataFrame:
    """Lower-cased, trimmed product names with the one product_id they name.

    A name shared by several distinct ids maps to NULL (ambiguous).
    """
    return (
        products.filter(F.col("name").isNotNull())
        .groupBy(F.lower(trim_space("name")).alias("name_key"))
        .agg(F.min("product_id").alias("lo"), F.max("product_id").alias("hi"))
        .select("name_key", F.when(F.col("lo") == F.col("hi"), F.col("lo")).alias("product_id"))
    )


def explode_order_items(orders: DataFrame, products: DataFrame) -> DataFrame:
    """One row per named item in each order's free-text item list.

    The list splits at every comma; pieces are trimmed and empty ones dropped,
    and ``position`` counts kept pieces from 1. A piece maps to a product when
    exactly one product id carries that name, ignoring case.
    """
    pieces = F.filter(
        F.transform(F.split(F.col("items"), ","), lambda p: trim_space(p)), lambda p: p != ""
    )
    exploded = latest_orders(orders).select(
        "order_id", F.posexplode(pieces).alias("pos", "item_name")
    )
    return (
        exploded.join(
            product_name_keys(products),
            F.lower(exploded["item_name"]) == F.col("name_key"),
            "left",
        )
        .select(
            "order_id",
            (F.col("pos") + 1).cast("int").alias("position"),
            "item_name",
            "product_id",
        )
    )


def units_by_product_month(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Units and distinct orders per (product, month of order creation).

    Lines are sorted once, by order and product, which serves the join and marks
    an order's first line of each product. Adding up the marks counts the
    orders, so no task has to hold them.
    """
    created = orders.select("order_id", month_start(parse_minute_time("created_at")).alias("month"), "ingested_at")
    months = latest_orders(created).select("order_id", "month").filter(F.col("month").isNotNull())
    same = Window.partitionBy("order_id", "product_id").orderBy("product_id")
    lines = items.select("order_id", "product_id", "quantity").repartition("order_id").withColumn("place", F.row_number().over(same))
    return (
        lines.join(months, "order_id")
        .groupBy("product_id", "month")
        .agg(
            F.sum("quantity").alias("units"),
            F.count_if(F.col("place") == 1).alias("orders"),
        )
    )


def _hours(start, end):
    return F.timestamp_diff("MINUTE", start, end) / F.lit(60.0)


def shipping_lead_times(orders: DataFrame) -> DataFrame:
    """Per creation month: delivered orders and mean and largest hours to delivery."""
    created = parse_minute_time("created_at")
    delivered = parse_minute_time("shipping_status_date_delivered")
    return (
        latest_orders(orders)
        .select(created.alias("c"), delivered.alias("d"), norm_status("shipping_status").alias("s"))
        .filter((F.col("s") == "delivered") & F.col("c").isNotNull() & F.col("d").isNotNull())
        .select(month_start("c").alias("month"), _hours(F.col("c"), F.col("d")).alias("h"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            F.avg("h").alias("avg_hours"),
            F.max("h").alias("max_hours"),
        )
    )


def order_status_funnel(orders: DataFrame) -> DataFrame:
    """Per creation month: orders, and how many reached each stage or were cancelled."""
    created = parse_minute_time("created_at")

    def reached(c: str):
        return F.count_if(parse_minute_time(c).isNotNull())

    return (
        latest_orders(orders)
        .filter(created.isNotNull())
        .groupBy(month_start(created).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            reached("shipping_status_date_preparing").alias("preparing"),
            reached("shipping_status_date_sent").alias("sent"),
            reached("shipping_status_date_delivered").alias("delivered"),
            F.count_if(norm_status("shipping_status") == "canceled").alias("canceled"),
        )
    )


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Buyers active per first-order month and months since that month.

    Latest order versions with a buyer and a valid creation time; a buyer's
    cohort is the month of their first such order. One row per (cohort_month,
    months_since) with at least one active buyer. The per-buyer first month is
    one row per buyer, so the join back never carries more than the orders.
    """
    created = parse_minute_time("created_at")
    active = (
        latest_orders(orders)
        .filter(F.col("user_id").isNotNull())
        .select("user_id", month_start(created).alias("month"))
        .filter(F.col("month").isNotNull())
        .distinct()
    )
    first = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    return (
        active.join(first, "user_id")
        .select(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
            "user_id",
        )
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )


# Reference SQL (DuckDB) for the tests.

_LATEST = q.latest_orders()

CUSTOMER_ORDER_SUMMARY_SQL = (
    "SELECT user_id, count(*) AS orders, CAST(sum(total) AS DECIMAL(20,2)) AS revenue, "
    f"min({q.ts('created_at')}) AS first_order_at, max({q.ts('created_at')}) AS last_order_at, "
    f"count(*) FILTER (WHERE {q.status('shipping_status')} = 'delivered') AS delivered_orders "
    f"FROM {_LATEST} WHERE user_id IS NOT NULL GROUP BY user_id"
)

ORDER_TOTAL_RECONCILIATION_SQL = (
    "WITH price AS (SELECT product_id, min(price) AS price FROM product_raw WHERE price IS NOT NULL "
    "GROUP BY product_id HAVING count(DISTINCT price) = 1), "
    "amt AS (SELECT i.order_id, CASE WHEN count(*) FILTER (WHERE i.quantity IS NULL OR p.price IS NULL) = 0 "
    "THEN CAST(sum(i.quantity * p.price) AS DECIMAL(20,2)) END AS items_amount "
    "FROM order_item_raw i LEFT JOIN price p ON i.product_id = p.product_id GROUP BY i.order_id) "
    "SELECT o.order_id, o.total, a.items_amount, CAST(o.total - a.items_amount AS DECIMAL(21,2)) AS difference, "
    f"(o.total - a.items_amount) = 0 AS matches FROM {_LATEST} o JOIN amt a ON o.order_id = a.order_id"
)

EXPLODE_ORDER_ITEMS_SQL = (
    "WITH names AS (SELECT lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS k, "
    "CASE WHEN min(product_id) = max(product_id) THEN min(product_id) END AS product_id "
    "FROM product_raw WHERE name IS NOT NULL GROUP BY 1), "
    "pieces AS (SELECT order_id, list_filter(list_transform(string_split(items, ','), "
    "lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')), lambda x: x <> '') AS l "
    f"FROM {_LATEST} WHERE items IS NOT NULL), "
    "ex AS (SELECT order_id, CAST(generate_subscripts(l, 1) AS INTEGER) AS position, unnest(l) AS item_name FROM pieces) "
    "SELECT ex.order_id, ex.position, ex.item_name, names.product_id FROM ex "
    "LEFT JOIN names ON lower(ex.item_name) = names.k"
)

UNITS_BY_PRODUCT_MONTH_SQL = (
    f"SELECT i.product_id, {q.month('o.created_at')} AS month, CAST(sum(i.quantity) AS BIGINT) AS units, "
    f"count(DISTINCT i.order_id) AS orders FROM order_item_raw i JOIN {_LATEST} o "
    f"ON i.order_id = o.order_id WHERE {q.ts('o.created_at')} IS NOT NULL GROUP BY 1, 2"
)

SHIPPING_LEAD_TIMES_SQL = (
    f"SELECT CAST(date_trunc('month', c) AS DATE) AS month, count(*) AS delivered_orders, "
    "avg(date_diff('minute', c, d) / 60.0) AS avg_hours, max(date_diff('minute', c, d) / 60.0) AS max_hours "
    f"FROM (SELECT {q.ts('created_at')} AS c, {q.ts('shipping_status_date_delivered')} AS d, "
    f"{q.status('shipping_status')} AS s FROM {_LATEST}) "
    "WHERE s = 'delivered' AND c IS NOT NULL AND d IS NOT NULL GROUP BY 1"
)

ORDER_STATUS_FUNNEL_SQL = (
    f"SELECT {q.month('created_at')} AS month, count(*) AS orders, "
    f"count({q.ts('shipping_status_date_preparing')}) AS preparing, "
    f"count({q.ts('shipping_status_date_sent')}) AS sent, "
    f"count({q.ts('shipping_status_date_delivered')}) AS delivered, "
    f"count(*) FILTER (WHERE {q.status('shipping_status')} = 'canceled') AS canceled "
    f"FROM {_LATEST} WHERE {q.ts('created_at')} IS NOT NULL GROUP BY 1"
)

CUSTOMER_COHORTS_SQL = (
    f"WITH a AS (SELECT DISTINCT user_id, {q.month('created_at')} AS month FROM {_LATEST} "
    f"WHERE user_id IS NOT NULL AND {q.ts('created_at')} IS NOT NULL), "
    "f AS (SELECT user_id, min(month) AS cohort_month FROM a GROUP BY user_id) "
    "SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, a.month) AS INTEGER) AS months_since, "
    "count(*) AS active_customers FROM a JOIN f ON a.user_id = f.user_id GROUP BY 1, 2"
)
