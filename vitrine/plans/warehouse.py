"""Loading the star schema: calendar, user and product dimensions, order fact.

The four tables are computed from the exports, staged in a new version
folder, checked (not-null, unique keys, foreign keys, ranges, text lengths)
on the staged data, and committed together only if no check fails. Rejected
rows are written with their reasons next to the tables. Each run stages a
full new version, so a rerun leaves the current tables' content unchanged.

Refused fact rows stay beside the tables. Once another user export brings the
users they lacked, they are appended to the fact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import cleaning, quality, star
from vitrine.schemas import DIM_PRODUTOS, DIM_TEMPO, DIM_USUARIOS, FATO_PEDIDOS
from vitrine.sources import tables
from vitrine.sources import warehouse as wh

TABLES = ("dim_tempo", "dim_usuarios", "dim_produtos", "fato_pedidos")
SCHEMAS = {
    "dim_tempo": DIM_TEMPO,
    "dim_usuarios": DIM_USUARIOS,
    "dim_produtos": DIM_PRODUTOS,
    "fato_pedidos": FATO_PEDIDOS,
}


class LoadCheckFailed(RuntimeError):
    """The staged tables break a warehouse constraint; nothing was committed."""


def create_if_absent(spark: SparkSession, root: str) -> None:
    """Publish empty tables with the declared schemas when the warehouse is new."""
    if wh.current_version(spark, root) is None:
        wh.publish(spark, root, {n: spark.createDataFrame([], SCHEMAS[n]) for n in TABLES})


def _checked(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Fact rows with the reason why the fact table refuses them, if it does."""
    known = fact.join(users.select("user_id", F.lit(True).alias("_known")), "user_id", "left")
    reason = F.when(F.col("_known").isNull(), "unknown user_id").when(F.col("created_at").isNull(), "invalid created_at")
    return known.select(*FATO_PEDIDOS.fieldNames(), reason.alias("reason"))


def _rejects(**refused: DataFrame) -> DataFrame:
    """Refused rows of all tables as JSON with their reasons."""
    parts = [
        df.select(F.lit(name).alias("table_name"), F.to_json(F.struct(*(c for c in df.columns if c != "reason"))).alias("row"), "reason")
        for name, df in refused.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _commit_checked(spark: SparkSession, root: str, version: str, *tables: DataFrame) -> None:
    """Commit the version unless its users, products, calendar and new fact rows break a check."""
    staged = f"{root}/versions/{version}"
    wh.stage_tables(root, version, {"violations": quality.warehouse_violations(*tables)})
    if not spark.read.parquet(f"{staged}/violations").isEmpty():
        raise LoadCheckFailed(f"staged version {version} breaks checks; all violations are in {staged}/violations")
    wh.commit(spark, root, version)


def load_warehouse(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Load the star schema from the exports in ``source`` into ``root``.

    Returns (table_name, loaded_rows, rejected_rows) for the committed version.
    Raises :class:`LoadCheckFailed` when a staged table breaks a check.
    """
    create_if_absent(spark, root)
    users, user_rejects = star.conform_users_split(cleaning.clean_users(tables.users(spark, source)))
    products, product_rejects = star.conform_products_split(
        cleaning.clean_products(tables.products(spark, source))
    )
    orders = cleaning.clean_orders(tables.orders(spark, source))
    calendar = star.calendar_from_orders(orders)

    version = wh.new_version()
    staged = f"{root}/versions/{version}"
    wh.stage_tables(root, version, {"dim_tempo": calendar, "dim_usuarios": users, "dim_produtos": products})
    loaded_users = spark.read.parquet(f"{staged}/dim_usuarios")
    loaded_calendar = spark.read.parquet(f"{staged}/dim_tempo")
    fact = star.build_order_fact(orders, loaded_calendar)
    _checked(fact, loaded_users).write.parquet(f"{staged}/checked_orders")  # numbered once, then split
    checked = spark.read.parquet(f"{staged}/checked_orders")
    refused = checked.filter("reason is not null")
    rejects = _rejects(dim_usuarios=user_rejects, dim_produtos=product_rejects, fato_pedidos=refused)
    wh.stage_tables(root, version, {"fato_pedidos": checked.filter("reason is null").drop("reason"), "rejects": rejects})

    loaded = {n: spark.read.parquet(f"{staged}/{n}") for n in TABLES}
    _commit_checked(spark, root, version, *(loaded[n] for n in ("dim_usuarios", "dim_produtos", "dim_tempo", "fato_pedidos")))
    return load_summary(spark, root)


def reload_rejected(users: DataFrame, root: str) -> DataFrame:
    """Refresh the user dimension from ``users`` and append the fact rows that were refused for lack of a user.

    ``users`` holds the rows of all user exports so far. Returns pedido_id,
    user_id, created_at and loaded for each row refused before. Those still
    refused wait for the next call, with a reason. The fact's earlier rows are
    neither read nor written. All takes effect with one commit, so a call that
    was stopped can be repeated, and repeating one that ended loads nothing.
    """
    spark, version = users.sparkSession, wh.new_version()
    staged = f"{root}/versions/{version}"
    dimension, user_rejects = star.conform_users_split(cleaning.clean_users(users))
    wh.stage_tables(root, version, {"dim_usuarios": dimension})
    dimension = spark.read.parquet(f"{staged}/dim_usuarios")
    refused = wh.read_table(spark, root, "checked_orders").filter("reason is not null").drop("reason")
    wh.stage_tables(root, version, {"checked_orders": _checked(refused, dimension)})
    checked = spark.read.parquet(f"{staged}/checked_orders")
    released = checked.filter("reason is null").drop("reason")
    earlier = wh.read_table(spark, root, "rejects").filter("table_name = 'dim_produtos'")
    rejects = _rejects(dim_usuarios=user_rejects, fato_pedidos=checked.filter("reason is not null")).unionByName(earlier)
    wh.take_over(spark, root, version, ("dim_tempo", "dim_produtos", "fato_pedidos"))
    wh.stage_tables(root, version, {"fato_pedidos": released, "rejects": rejects})
    others = (wh.read_table(spark, root, n) for n in ("dim_produtos", "dim_tempo"))
    _commit_checked(spark, root, version, dimension, *others, spark.read.parquet(f"{staged}/fato_pedidos"))
    return checked.select("pedido_id", "user_id", "created_at", F.col("reason").isNull().alias("loaded"))


def load_summary(spark: SparkSession, root: str) -> DataFrame:
    """(table_name, loaded_rows, rejected_rows) of the current version."""
    rejected = wh.read_table(spark, root, "rejects").groupBy("table_name").agg(F.count(F.lit(1)).alias("rejected_rows"))
    counts = None
    for name in TABLES:
        c = wh.read_table(spark, root, name).agg(F.count(F.lit(1)).alias("loaded_rows")).select(
            F.lit(name).alias("table_name"), "loaded_rows"
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts.join(rejected, "table_name", "left").select(
        "table_name", "loaded_rows", F.coalesce("rejected_rows", F.lit(0)).cast("bigint").alias("rejected_rows")
    )


# Reference SQL (DuckDB) for the tests.

_BOTH_EXPORTS = star.CONFORM_USERS_SQL.replace("FROM user_raw", "FROM (FROM user_raw UNION ALL BY NAME FROM user_next_raw)")

RELOAD_REJECTED_ORDERS_SQL = (
    "SELECT f.pedido_id, f.user_id, f.created_at, f.created_at IS NOT NULL AND b.user_id IS NOT NULL AS loaded "
    f"FROM ({star.BUILD_ORDER_FACT_SQL}) f LEFT JOIN ({star.CONFORM_USERS_SQL}) a ON f.user_id = a.user_id "
    f"LEFT JOIN ({_BOTH_EXPORTS}) b ON f.user_id = b.user_id WHERE a.user_id IS NULL OR f.created_at IS NULL"
)
