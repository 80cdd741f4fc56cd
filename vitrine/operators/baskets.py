"""Products that are bought together.

Two products meet in an order by a join of its products with themselves, so
an order's pairs grow with the square of its products. Large orders are dealt
to several parts: each product stands in one part on one side and in all parts
on the other, so every pair meets once and no task gets a whole large order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Products of an order from which it is dealt to several parts.
LARGE_ORDER = 2_000


def pair_counts(baskets: DataFrame, large: int = LARGE_ORDER) -> DataFrame:
    """(a, b, n): in how many orders products a < b occur together, from distinct (order_id, product_id)."""
    sizes = baskets.groupBy("order_id").agg(F.count("*").alias("products")).filter("products > 1")
    dealt = baskets.join(sizes, "order_id").withColumn("parts", F.ceil(F.col("products") / large).cast("int"))
    one = dealt.select("order_id", F.pmod(F.xxhash64("product_id"), F.col("parts")).cast("int").alias("part"), F.col("product_id").alias("a"))
    every = dealt.select("order_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("product_id").alias("b"))
    return one.join(every, ["order_id", "part"]).filter("a < b").groupBy("a", "b").agg(F.count("*").alias("n"))


def products_bought_together(items: DataFrame, companions: int = 5, large: int = LARGE_ORDER) -> DataFrame:
    """For each product, the ``companions`` other products that share most orders with it.

    An order contains a product if a line names both, whatever the quantity.
    ``share`` is the part of the product's orders that hold the companion too;
    ties go to the smaller product_id.
    """
    baskets = items.filter("order_id is not null and product_id is not null").select("order_id", "product_id").distinct()
    pairs = pair_counts(baskets, large)
    sides = F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("companion_id")), F.struct(F.col("b").alias("product_id"), F.col("a").alias("companion_id")))
    both = pairs.select(F.explode(sides).alias("p"), "n").select("p.*", F.col("n").alias("orders_together"))
    ranked = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "companion_id")
    first = both.withColumn("position", F.row_number().over(ranked)).filter(F.col("position") <= companions)
    orders = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    share = (F.col("orders_together") / F.col("orders")).alias("share")
    return first.join(orders, "product_id").select("product_id", "position", "companion_id", "orders_together", share)


# Reference SQL (DuckDB) for the tests.

PRODUCTS_BOUGHT_TOGETHER_SQL = (
    "WITH b AS (SELECT DISTINCT order_id, product_id FROM order_item_raw WHERE order_id IS NOT NULL AND product_id IS NOT NULL), "
    "t AS (SELECT product_id, count(*) AS orders FROM b GROUP BY 1), "
    "p AS (SELECT x.product_id, y.product_id AS companion_id, count(*) AS orders_together FROM b x JOIN b y "
    "ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY 1, 2), "
    "r AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, companion_id) AS INTEGER) AS position FROM p) "
    "SELECT product_id, position, companion_id, orders_together, orders_together / orders AS share "
    "FROM r JOIN t USING (product_id) WHERE position <= 5"
)
