"""Sales with every subtotal over period, price tier and payment method."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.star import CALENDAR_FROM_ORDERS_SQL, CONFORM_PRODUCTS_SQL, ORDER_LINE_FACT_SQL

DIMENSIONS = ("ano", "trimestre", "price_tier", "payment_method")
#: All time, each year, and each quarter of a year.
PERIODS = ((), ("ano",), ("ano", "trimestre"))
TIERS = ((), ("price_tier",))
METHODS = ((), ("payment_method",))
LEVELS = [sum(parts, ()) for parts in product(PERIODS, TIERS, METHODS)]


def sales_cube(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines, units, revenue, orders and buyers for each combination of the dimensions or all of one (NULL).

    ``lines`` are those of the order-line fact. An order has one buyer, date
    and payment method, so it can be counted twice only over several tiers:
    one row of each order is marked, and all other measures but the buyers add
    up from the finest combinations.
    """
    price = F.col("price")
    tier = F.when(price < 50, "Low").when(price < 200, "Medium").otherwise("High")
    period = F.year("created_at").alias("ano"), F.quarter("created_at").alias("trimestre")
    sold = lines.join(products.select("product_id", tier.alias("price_tier")), "product_id")
    sold = sold.select("pedido_id", "user_id", *period, "price_tier", "payment_method", "items", "total")
    first = F.row_number().over(Window.partitionBy("pedido_id").orderBy("price_tier")) == 1
    finest = (
        sold.groupBy("pedido_id", *DIMENSIONS)
        .agg(F.count("*").alias("order_lines"), F.sum("items").alias("units"), F.sum("total").alias("revenue"))
        .withColumn("first", first.cast("int"))
        .groupBy(*DIMENSIONS)
        .agg(*(F.sum(c).alias(c) for c in ("order_lines", "units", "revenue", "first")), F.count("*").alias("in_tier"))
    )
    sums = finest.groupingSets([[F.col(c) for c in level] for level in LEVELS], *map(F.col, DIMENSIONS)).agg(
        F.sum("order_lines").alias("order_lines"),
        F.sum("units").alias("units"),
        F.sum("revenue").cast("decimal(30,2)").alias("revenue"),
        F.when(F.grouping("price_tier") == 1, F.sum("first")).otherwise(F.sum("in_tier")).alias("orders"),
    )
    # Each has one row for a combination, and grouping matches NULLs as well.
    both = sums.unionByName(_buyers(sold), allowMissingColumns=True).groupBy(*DIMENSIONS)
    return both.agg(*(F.max(c).alias(c) for c in ("order_lines", "units", "revenue", "orders", "buyers")))


def _buyers(sold: DataFrame) -> DataFrame:
    """Distinct buyers of each combination.

    A buyer's combinations are gathered in one row and taken to the subtotals
    there, so no task holds buyers times subtotals.
    """

    def reached(level: tuple[str, ...]) -> Column:
        def subtotal(cell: Column) -> Column:
            return F.struct(*((cell[c] if c in level else F.lit(None).cast(sold.schema[c].dataType)).alias(c) for c in DIMENSIONS))

        return F.array_distinct(F.transform("cells", subtotal))

    cells = sold.groupBy("user_id").agg(F.collect_set(F.struct(*DIMENSIONS)).alias("cells"))
    found = cells.select(F.explode(F.concat(*map(reached, LEVELS))).alias("cell")).select("cell.*")
    return found.groupBy(*DIMENSIONS).agg(F.count("*").alias("buyers"))


# Reference SQL (DuckDB) for the tests.

SALES_CUBE_SQL = (
    "SELECT c.ano, c.trimestre, p.price_tier, f.payment_method, count(*) AS order_lines, CAST(sum(f.items) AS BIGINT) AS units, "
    "CAST(sum(f.total) AS DECIMAL(30,2)) AS revenue, count(DISTINCT f.pedido_id) AS orders, count(DISTINCT f.user_id) AS buyers "
    f"FROM ({ORDER_LINE_FACT_SQL}) f JOIN ({CALENDAR_FROM_ORDERS_SQL}) c ON f.tempo_id = c.tempo_id "
    "JOIN (SELECT product_id, CASE WHEN price < 50 THEN 'Low' WHEN price < 200 THEN 'Medium' ELSE 'High' END AS price_tier "
    f"FROM ({CONFORM_PRODUCTS_SQL})) p ON f.product_id = p.product_id "
    "GROUP BY ROLLUP(c.ano, c.trimestre), CUBE(p.price_tier, f.payment_method) HAVING count(*) > 0"
)
