"""Joining and summing records as they were known at a past date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import month_start, norm_status, parse_minute_time
from vitrine.functions import sql_fragments as q
from vitrine.operators.versions import USER_DIMENSION_HISTORY_SQL, latest_orders


def orders_with_buyer_version(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Each order's latest version with its buyer's record as it was valid on the day of purchase.

    ``history`` holds the buyers' numbered versions with their validity; of
    several that begin on one day the last counts. An order without a buyer or
    a day, or from before all versions of its buyer, keeps NULLs.
    """
    dated = latest_orders(orders).select("order_id", "user_id", F.to_date(parse_minute_time("created_at")).alias("order_date"))
    versions = history.select(F.col("user_id").alias("_buyer"), "version_no", "name", "email", "cpf", "valid_from", "valid_to", "is_current")
    day = F.col("order_date")
    # The next version's start is after the day for one version only, even where versions begin on one day.
    valid = day.isNotNull() & (F.col("valid_from").isNull() | (F.col("valid_from") <= day)) & (F.col("is_current") | (F.col("valid_to") > day))
    joined = dated.join(versions, (F.col("user_id") == F.col("_buyer")) & valid, "left")
    return joined.select("order_id", "user_id", "order_date", "version_no", "name", "email", "cpf")


def _next_close(time: str) -> Column:
    """The first month's start after a time, when the version received then first counts."""
    return F.add_months(F.trunc(F.to_date(time), "month"), 1)


def monthly_revenue_restatements(orders: DataFrame) -> DataFrame:
    """Paid revenue of each order month as known at every month-end close.

    A close is the start of a month after the first arrival and not after the
    last. Each version adds to its order month at the first close after its
    arrival and is taken back at the first close after the next version's.
    These changes are added up by close and month before they are run through
    in order, so the work follows the versions and not the number of closes.
    """
    arrived = Window.partitionBy("order_id").orderBy("ingested_at")
    created = parse_minute_time("created_at")
    paid = F.coalesce(norm_status("payment_status") == "paid", F.lit(False))
    versions = (
        orders.select("order_id", "ingested_at", month_start(created).alias("month"), paid.alias("paid"), F.when(paid, F.col("total")).alias("total"))
        .dropDuplicates(["order_id", "ingested_at"])
        .withColumn("replaced_at", F.lead("ingested_at").over(arrived))
        .filter(F.col("month").isNotNull())
        .select("month", "paid", "total", _next_close("ingested_at").alias("since"), _next_close("replaced_at").alias("until"))
        .filter("until is null or since < until")
    )
    ends = F.filter(F.array(F.struct(F.col("since").alias("close"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("close"), F.lit(-1).alias("sign"))), lambda e: e["close"].isNotNull())
    changes = (
        versions.select("month", "paid", "total", F.explode(ends).alias("e"))
        .groupBy("month", F.col("e.close").alias("close_date"))
        .agg(
            F.sum("e.sign").alias("orders"),
            F.sum(F.when(F.col("paid"), F.col("e.sign")).otherwise(0)).alias("paid_orders"),
            F.sum(F.coalesce(F.col("total") * F.col("e.sign"), F.lit(0))).alias("paid_revenue"),
        )
    )
    last = orders.agg(F.trunc(F.to_date(F.max("ingested_at")), "month")).scalar()
    so_far = Window.partitionBy("month").orderBy("close_date")
    known = changes.select("month", "close_date", *(F.sum(c).over(so_far).alias(c) for c in ("orders", "paid_orders", "paid_revenue")), F.lead("close_date").over(so_far).alias("changed"))
    # A month's figures stand at every close until they change.
    held = known.withColumn("last_close", last).filter("close_date <= last_close")
    stop = F.least(F.col("last_close"), F.coalesce(F.add_months("changed", -1), F.col("last_close")))
    closes = held.withColumn("close_date", F.explode(F.sequence("close_date", stop, F.expr("interval 1 month"))))
    revenue = F.col("paid_revenue").cast("decimal(20,2)")
    change = (revenue - F.coalesce(F.lag(revenue).over(so_far), F.lit(0))).cast("decimal(21,2)")
    return closes.select("close_date", "month", "orders", "paid_orders", revenue.alias("paid_revenue"), change.alias("change")).filter("orders > 0")


# Reference SQL (DuckDB) for the tests.

ORDERS_WITH_BUYER_VERSION_SQL = (
    f"WITH o AS (SELECT order_id, user_id, CAST({q.ts('created_at')} AS DATE) AS order_date FROM {q.latest_orders()}), "
    f"h AS ({USER_DIMENSION_HISTORY_SQL}), "
    "m AS (SELECT o.order_id, max(h.version_no) AS version_no FROM o JOIN h ON o.user_id = h.user_id AND o.order_date IS NOT NULL "
    "AND (h.valid_from IS NULL OR h.valid_from <= o.order_date) GROUP BY 1) "
    "SELECT o.order_id, o.user_id, o.order_date, m.version_no, h.name, h.email, h.cpf FROM o LEFT JOIN m USING (order_id) "
    "LEFT JOIN h ON h.user_id = o.user_id AND h.version_no = m.version_no"
)

MONTHLY_REVENUE_RESTATEMENTS_SQL = (
    "WITH c AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(ingested_at)) + INTERVAL 1 MONTH, max(ingested_at), INTERVAL 1 MONTH)) AS DATE) AS close_date FROM order_raw), "
    "v AS (SELECT c.close_date, r.*, row_number() OVER (PARTITION BY c.close_date, order_id ORDER BY ingested_at DESC) AS rn "
    "FROM c JOIN order_raw r ON r.ingested_at < c.close_date), "
    f"s AS (SELECT close_date, {q.month('created_at')} AS month, count(*) AS orders, count(*) FILTER (WHERE {q.status('payment_status')} = 'paid') AS paid_orders, "
    f"CAST(coalesce(sum(total) FILTER (WHERE {q.status('payment_status')} = 'paid'), 0) AS DECIMAL(20,2)) AS paid_revenue "
    f"FROM v WHERE rn = 1 AND {q.ts('created_at')} IS NOT NULL GROUP BY 1, 2) "
    "SELECT s.close_date, s.month, s.orders, s.paid_orders, s.paid_revenue, CAST(s.paid_revenue - coalesce(p.paid_revenue, 0) AS DECIMAL(21,2)) AS change "
    "FROM s LEFT JOIN s p ON p.month = s.month AND p.close_date = s.close_date - INTERVAL 1 MONTH"
)
