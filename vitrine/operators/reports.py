"""Aggregate reports over cleaned orders, raw exports, marts and the star schema.

Every report is one grouped aggregation: Spark aggregates partially on each
map task before the shuffle, so a heavy key (a big buyer, a best-selling
product) never funnels raw rows into one task. Joins against dimension-like
inputs aggregate the big side first, then join the small results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import month_start, parse_minute_time
from vitrine.functions import sql_fragments as q
from vitrine.operators import cleaning, staging

MONEY_SUM = "decimal(20,2)"
MONEY_AVG = "decimal(14,6)"


def exact_mean(total: Column, count: Column) -> Column:
    """Mean of a money sum over a count, as DECIMAL(14,6) rounded half-up."""
    return F.when(count > 0, (total / count).cast(MONEY_AVG))


# Reports of the daily batch job, over cleaned orders.


def orders_by_month(clean: DataFrame) -> DataFrame:
    """Cleaned orders per 'yyyy-MM' month of created_at, ascending; bad times left out."""
    month = F.date_format(parse_minute_time("created_at"), "yyyy-MM")
    return (
        clean.select(month.alias("created_at"))
        .filter(F.col("created_at").isNotNull())
        .groupBy("created_at")
        .count()
        .orderBy("created_at")
    )


def revenue_by_payment(clean: DataFrame) -> DataFrame:
    """Summed total per payment method, ascending; NULL methods left out."""
    return (
        clean.filter(F.col("payment_method").isNotNull())
        .groupBy("payment_method")
        .agg(F.sum("total").alias("total"))
        .orderBy("payment_method")
    )


def orders_by_status(clean: DataFrame) -> DataFrame:
    """Cleaned orders per shipping status, ascending; NULL statuses left out."""
    return (
        clean.filter(F.col("shipping_status").isNotNull())
        .groupBy("shipping_status")
        .count()
        .orderBy("shipping_status")
    )


# Ad hoc reports over the raw exports.


def raw_orders_by_year_month(orders: DataFrame) -> DataFrame:
    """Raw order rows per (year, month) of created_at; bad times form a NULL group."""
    ts = parse_minute_time("created_at")
    return (
        orders.groupBy(F.year(ts).alias("ano"), F.month(ts).alias("mes"))
        .agg(F.count(F.lit(1)).alias("total_pedidos"))
        .orderBy(F.asc_nulls_last("ano"), F.asc_nulls_last("mes"))
    )


def raw_revenue_by_payment(orders: DataFrame) -> DataFrame:
    """Summed raw totals per payment method, paid or not, largest first."""
    return (
        orders.groupBy("payment_method")
        .agg(F.sum("total").alias("receita_total"))
        .orderBy(F.desc_nulls_first("receita_total"), F.asc_nulls_first("payment_method"))
    )


def raw_orders_by_status(orders: DataFrame) -> DataFrame:
    """Raw order rows per shipping status, most frequent first."""
    return (
        orders.groupBy("shipping_status")
        .agg(F.count(F.lit(1)).alias("total_pedidos"))
        .orderBy(F.desc("total_pedidos"), F.asc_nulls_first("shipping_status"))
    )


def best_selling_product(products: DataFrame, items: DataFrame) -> DataFrame:
    """The product with the largest summed quantity over all line items.

    Every product row pairs with every item row of its id. The sum over the
    pairs of a (product_id, name) group equals (rows of that group) x (sum of
    the product's item quantities), so items are reduced to one row per
    product before the join and the hot product never skews a task.
    """
    per_product = items.groupBy("product_id").agg(F.sum("quantity").alias("qty"))
    groups = products.groupBy("product_id", "name").agg(F.count(F.lit(1)).alias("copies"))
    return (
        groups.join(per_product, "product_id")
        .select(
            "product_id",
            F.col("name").alias("nome_produto"),
            (F.col("qty") * F.col("copies")).alias("quantidade_total"),
        )
        .orderBy(
            F.desc_nulls_last("quantidade_total"),
            F.asc("product_id"),
            F.asc_nulls_last("nome_produto"),
        )
        .limit(1)
    )


def avg_ticket_by_customer(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Mean order total per known (user_id, name), highest first.

    Repeated user rows multiply every order equally, so the mean over the
    pairs is the user's own mean: orders are reduced to a sum and a count per
    user before joining, which keeps a heavy buyer to one row.
    """
    per_user = (
        orders.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.sum("total").alias("s"), F.count("total").alias("n"))
    )
    names = users.select("user_id", F.col("name").alias("nome_cliente")).distinct()
    return (
        per_user.join(names, "user_id")
        .select("user_id", "nome_cliente", exact_mean(F.col("s"), F.col("n")).alias("ticket_medio"))
        .orderBy(
            F.desc_nulls_first("ticket_medio"), F.asc("user_id"), F.asc_nulls_first("nome_cliente")
        )
    )


# Reports over the order mart.


def _order_sums(orders: DataFrame, group: Column, name: str, users: DataFrame | None) -> DataFrame:
    """Orders, revenue, mean, buyers and paid orders per ``group``.

    ``orders`` is the order mart or, with ``users``, the staged orders before
    their join with that user mart. Orders are added up per group and buyer
    first, so a heavy buyer joins as one row; a buyer with several user rows
    counts once for each, as in the mart.
    """
    paid = F.coalesce("is_paid", F.lit(False))
    sums = orders.groupBy(group.alias(name), "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("order_total").alias("s"),
        F.count_if(paid).alias("paid_n"),
        F.sum(F.when(paid, F.col("order_total")).otherwise(F.lit(0).cast("decimal(10,2)"))).alias("paid_s"),
    )
    copies = F.lit(1).cast("bigint")
    if users is not None:
        sums = sums.join(users.groupBy("user_id").agg(F.count(F.lit(1)).alias("copies")), "user_id", "left")
        copies = F.coalesce("copies", F.lit(1))
    orders_n, revenue = F.sum(F.col("n") * copies), F.sum(F.col("s") * copies).cast(MONEY_SUM)
    return sums.groupBy(name).agg(
        orders_n.alias("total_orders"),
        revenue.alias("total_revenue"),
        exact_mean(revenue, orders_n).alias("avg_order_value"),
        F.count("user_id").alias("unique_customers"),
        F.sum(F.col("paid_n") * copies).alias("paid_orders"),
        F.sum(F.col("paid_s") * copies).cast(MONEY_SUM).alias("paid_revenue"),
    )


def rpt_monthly_orders(orders: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Monthly orders, revenue, mean value and distinct buyers; bad times one NULL month."""
    sums = _order_sums(orders, month_start(parse_minute_time("order_date")), "month", users)
    return sums.drop("paid_orders", "paid_revenue").orderBy(F.asc_nulls_last("month"))


def rpt_payment_revenue(orders: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Per payment method: orders, revenue, mean, and count and revenue of paid orders."""
    sums = _order_sums(orders, F.col("payment_method"), "payment_method", users).drop("unique_customers")
    return sums.orderBy(F.desc_nulls_first("total_revenue"), F.asc_nulls_first("payment_method"))


def rpt_shipping_status(orders: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Per shipping status: orders, revenue, mean value and distinct buyers."""
    sums = _order_sums(orders, F.col("shipping_status"), "shipping_status", users)
    return sums.drop("paid_orders", "paid_revenue").orderBy(F.desc("total_orders"), F.asc_nulls_first("shipping_status"))


# Reports over the star schema.


def top_users_by_orders(dim_usuarios: DataFrame, fact: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` user names with the most fact rows; namesakes merge.

    Fact rows are counted per user_id first, so the join sees one row per
    buyer; the top-k is a bounded ``TakeOrderedAndProject``.
    """
    per_user = fact.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        dim_usuarios.select("user_id", "name")
        .join(per_user, "user_id")
        .groupBy("name")
        .agg(F.sum("n").alias("total_pedidos"))
        .orderBy(F.desc("total_pedidos"), F.asc_nulls_first("name"))
        .limit(k)
    )


def units_by_product(dim_produtos: DataFrame, items: DataFrame) -> DataFrame:
    """Summed units per product name over line items, largest first; namesakes merge."""
    per_product = items.groupBy("product_id").agg(F.sum("quantity").alias("q"))
    return (
        dim_produtos.select("product_id", "name")
        .join(per_product, "product_id")
        .groupBy("name")
        .agg(F.sum("q").alias("quantidade_total"))
        .orderBy(F.desc_nulls_last("quantidade_total"), F.asc_nulls_first("name"))
    )


def sales_by_calendar(dim_tempo: DataFrame, fact: DataFrame, grain: str = "day") -> DataFrame:
    """Orders and revenue labelled by month name and year, in date order.

    With ``grain='day'`` (the warehouse report as specified) there is one row
    per calendar day with orders; ``grain='month'`` gives one row per month.
    """
    per_day = (
        fact.filter(F.col("tempo_id").isNotNull())
        .groupBy("tempo_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("s"))
    )
    joined = dim_tempo.join(per_day, "tempo_id")
    if grain == "month":
        joined = joined.groupBy("nome_mes", "ano").agg(
            F.min("data").alias("data"), F.sum("n").alias("n"), F.sum("s").alias("s")
        )
    return joined.orderBy("data").select(
        "nome_mes",
        "ano",
        F.col("n").cast("bigint").alias("total_pedidos"),
        F.col("s").cast(MONEY_SUM).alias("receita_total"),
    )


def fact_orders_by_status(fact: DataFrame) -> DataFrame:
    """Fact rows per shipping status, most frequent first."""
    return (
        fact.groupBy("shipping_status")
        .agg(F.count(F.lit(1)).alias("total"))
        .orderBy(F.desc("total"), F.asc_nulls_first("shipping_status"))
    )


def fact_revenue_by_payment(fact: DataFrame) -> DataFrame:
    """Fact revenue per payment method, largest first."""
    return (
        fact.groupBy("payment_method")
        .agg(F.sum("total").alias("receita_total"))
        .orderBy(F.desc_nulls_first("receita_total"), F.asc_nulls_first("payment_method"))
    )


# Reference SQL (DuckDB) for the tests.

_CLEAN = f"({cleaning.CLEAN_ORDERS_SQL})"
_FCT = f"({staging.FCT_ORDERS_SQL})"

ORDERS_BY_MONTH_SQL = (
    f"SELECT strftime({q.ts('created_at')}, '%Y-%m') AS created_at, count(*) AS count FROM {_CLEAN} "
    f"WHERE {q.ts('created_at')} IS NOT NULL GROUP BY 1 ORDER BY 1"
)

REVENUE_BY_PAYMENT_SQL = (
    f"SELECT payment_method, CAST(sum(total) AS DECIMAL(20,2)) AS total FROM {_CLEAN} "
    "WHERE payment_method IS NOT NULL GROUP BY 1 ORDER BY 1"
)

ORDERS_BY_STATUS_SQL = (
    f"SELECT shipping_status, count(*) AS count FROM {_CLEAN} "
    "WHERE shipping_status IS NOT NULL GROUP BY 1 ORDER BY 1"
)

RAW_ORDERS_BY_YEAR_MONTH_SQL = (
    f"SELECT CAST(year({q.ts('created_at')}) AS INTEGER) AS ano, "
    f"CAST(month({q.ts('created_at')}) AS INTEGER) AS mes, count(*) AS total_pedidos "
    "FROM order_raw GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST"
)

RAW_REVENUE_BY_PAYMENT_SQL = (
    "SELECT payment_method, CAST(sum(total) AS DECIMAL(20,2)) AS receita_total FROM order_raw "
    "GROUP BY 1 ORDER BY 2 DESC NULLS FIRST, 1 NULLS FIRST"
)

RAW_ORDERS_BY_STATUS_SQL = (
    "SELECT shipping_status, count(*) AS total_pedidos FROM order_raw "
    "GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST"
)

BEST_SELLING_PRODUCT_SQL = (
    "SELECT p.product_id, p.name AS nome_produto, CAST(sum(i.quantity) AS BIGINT) AS quantidade_total "
    "FROM product_raw p JOIN order_item_raw i ON p.product_id = i.product_id "
    "GROUP BY 1, 2 ORDER BY 3 DESC NULLS LAST, 1, 2 NULLS LAST LIMIT 1"
)

AVG_TICKET_BY_CUSTOMER_SQL = (
    f"SELECT u.user_id, u.name AS nome_cliente, {q.avg6('o.total')} AS ticket_medio "
    "FROM order_raw o JOIN user_raw u ON o.user_id = u.user_id "
    "GROUP BY 1, 2 ORDER BY 3 DESC NULLS FIRST, 1, 2 NULLS FIRST"
)

RPT_MONTHLY_ORDERS_SQL = (
    f"SELECT {q.month('order_date')} AS month, count(*) AS total_orders, "
    f"CAST(sum(order_total) AS DECIMAL(20,2)) AS total_revenue, {q.avg6('order_total')} AS avg_order_value, "
    f"count(DISTINCT user_id) AS unique_customers FROM {_FCT} GROUP BY 1 ORDER BY 1 NULLS LAST"
)

RPT_PAYMENT_REVENUE_SQL = (
    "SELECT payment_method, count(*) AS total_orders, "
    f"CAST(sum(order_total) AS DECIMAL(20,2)) AS total_revenue, {q.avg6('order_total')} AS avg_order_value, "
    "count(*) FILTER (WHERE is_paid) AS paid_orders, "
    "CAST(coalesce(sum(order_total) FILTER (WHERE is_paid), 0) AS DECIMAL(20,2)) AS paid_revenue "
    f"FROM {_FCT} GROUP BY 1 ORDER BY 3 DESC NULLS FIRST, 1 NULLS FIRST"
)

RPT_SHIPPING_STATUS_SQL = (
    "SELECT shipping_status, count(*) AS total_orders, "
    f"CAST(sum(order_total) AS DECIMAL(20,2)) AS total_revenue, {q.avg6('order_total')} AS avg_order_value, "
    f"count(DISTINCT user_id) AS unique_customers FROM {_FCT} GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST"
)
