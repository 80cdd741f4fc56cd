"""Data-quality checks that return their violations as DataFrames.

Parquet tables accept NULLs in required columns and enforce no keys or
ranges, so the warehouse constraints are checked by queries: each returns
one row per violation group and is empty on clean data. Every check is a
single aggregate per table (map-side combined), never a per-column loop of
jobs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators import star


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _unpivot_counts(table: str, counts: DataFrame, value_name: str) -> DataFrame:
    return counts.unpivot([], counts.columns, "column_name", value_name).select(
        F.lit(table).alias("table_name"), "column_name", F.col(value_name).cast("bigint").alias(value_name)
    )


def null_counts(table: str, df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(table_name, column_name, null_count) for each column, in one pass."""
    cols = list(columns) if columns else df.columns
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in cols])
    return _unpivot_counts(table, counts, "null_count")


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL counts for every column of every table, zeros included."""
    return _union_all([null_counts(name, df) for name, df in tables.items()])


def duplicate_keys(table: str, df: DataFrame, key: str) -> DataFrame:
    """(table_name, key_value, n) for non-NULL key values held by two or more rows."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .select(F.lit(table).alias("table_name"), "key_value", "n")
    )


def check_unique(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Repeated key values across the given (table, key) pairs."""
    return _union_all([duplicate_keys(name, df, key) for name, (df, key) in tables.items()])


def orphan_keys(relation: str, child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """(relation, key_value, n): child key values with no parent row; NULL keys pass.

    The child is counted per key before the anti-join, so the join sees one
    row per distinct key however skewed the child is.
    """
    counts = (
        child.filter(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    parents = parent.select(F.col(parent_key).alias("key_value"))
    return counts.join(parents, "key_value", "left_anti").select(
        F.lit(relation).alias("relation"), "key_value", "n"
    )


def check_foreign_keys(
    users: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Orphans of the three export relations: order->user, item->order, item->product."""
    return _union_all(
        [
            orphan_keys("order_raw.user_id", orders, "user_id", users, "user_id"),
            orphan_keys("order_item_raw.order_id", items, "order_id", orders, "order_id"),
            orphan_keys("order_item_raw.product_id", items, "product_id", products, "product_id"),
        ]
    )


def range_violations(df: DataFrame, key: str, column: str, lo: int, hi: int) -> DataFrame:
    """Rows whose ``column`` lies outside [lo, hi]; NULL passes."""
    return df.filter(~F.col(column).between(lo, hi)).select(
        key, F.lit(column).alias("column_name"), F.col(column).cast("int").alias("value")
    )


def check_ranges(calendar: DataFrame) -> DataFrame:
    """Calendar rows with a quarter outside 1-4 or a semester outside 1-2."""
    return range_violations(calendar, "data", "trimestre", 1, 4).unionByName(
        range_violations(calendar, "data", "semestre", 1, 2)
    )


def length_violations(table: str, df: DataFrame, bounds: Mapping[str, int]) -> DataFrame:
    """(table_name, column_name, violations) for columns with values over their length."""
    counts = df.agg(*[F.count_if(F.length(c) > n).alias(c) for c, n in bounds.items()])
    return _unpivot_counts(table, counts, "violations").filter(F.col("violations") > 0)


def check_type_bounds(tables: Mapping[str, DataFrame], bounds: Mapping[str, Mapping[str, int]]) -> DataFrame:
    """Values longer than their declared warehouse column length, per column."""
    return _union_all([length_violations(t, tables[t], b) for t, b in bounds.items()])


def warehouse_violations(
    users: DataFrame, products: DataFrame, calendar: DataFrame, fact: DataFrame
) -> DataFrame:
    """All constraint breaks of a star schema about to be written, as (check, detail, n).

    Not-null on required columns, unique keys, fact keys with no parent, the
    calendar's ranges and the declared text lengths. Empty when the load is
    valid.
    """
    required = {
        "dim_usuarios": (users, ["user_id", "name", "entry_date", "entry_time", "email", "cpf"]),
        "dim_produtos": (products, ["product_id", "name", "price", "stock", "created_at"]),
        "dim_tempo": (calendar, calendar.columns),
        "fato_pedidos": (
            fact,
            ["pedido_id", "user_id", "created_at", "items", "total", "payment_status", "payment_method", "shipping_status"],
        ),
    }
    frames = [
        null_counts(t, df, cols)
        .filter(F.col("null_count") > 0)
        .select(F.lit("not_null").alias("check"), F.concat_ws(".", "table_name", "column_name").alias("detail"), F.col("null_count").alias("n"))
        for t, (df, cols) in required.items()
    ]
    for t, df, key in (
        ("dim_usuarios", users, "user_id"),
        ("dim_produtos", products, "product_id"),
        ("dim_tempo", calendar, "tempo_id"),
        ("dim_tempo", calendar, "data"),
        ("fato_pedidos", fact, "pedido_id"),
    ):
        frames.append(
            duplicate_keys(t, df, key).select(
                F.lit("unique").alias("check"),
                F.concat_ws(".", F.lit(t), F.lit(key), F.col("key_value").cast("string")).alias("detail"),
                "n",
            )
        )
    for rel, parent, key in (
        ("fato_pedidos.user_id", users, "user_id"),
        ("fato_pedidos.product_id", products, "product_id"),
        ("fato_pedidos.tempo_id", calendar, "tempo_id"),
    ):
        frames.append(
            orphan_keys(rel, fact, key, parent, key).select(
                F.lit("foreign_key").alias("check"),
                F.concat_ws(":", "relation", F.col("key_value").cast("string")).alias("detail"),
                "n",
            )
        )
    frames.append(
        check_ranges(calendar)
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("range").alias("check"), F.col("column_name").alias("detail"), "n")
    )
    lengths = {
        "dim_usuarios": (users, {"name": 100, "email": 100, "cpf": 14}),
        "dim_produtos": (products, {"name": 100}),
        "fato_pedidos": (fact, {"payment_status": 50, "payment_method": 50, "shipping_status": 50}),
    }
    for t, (df, b) in lengths.items():
        frames.append(
            length_violations(t, df, b).select(
                F.lit("length").alias("check"),
                F.concat_ws(".", "table_name", "column_name").alias("detail"),
                F.col("violations").alias("n"),
            )
        )
    return _union_all(frames)


# Reference SQL (DuckDB) for the tests.

USER_COLUMNS = ("user_id", "name", "entry_date", "entry_time", "update_date", "email", "cpf")
PRODUCT_COLUMNS = ("product_id", "name", "price", "stock", "created_at", "description")
ORDER_COLUMNS = (
    "order_id",
    "user_id",
    "created_at",
    "items",
    "total",
    "payment_status",
    "payment_method",
    "payment_date",
    "shipping_status",
    "shipping_status_date_awaiting_payment",
    "shipping_status_date_preparing",
    "shipping_status_date_sent",
    "shipping_status_date_delivered",
    "ingested_at",
)


def _nulls_sql(table: str, cols: Sequence[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM {table}"
        for c in cols
    )


CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    [
        _nulls_sql("user_raw", USER_COLUMNS),
        _nulls_sql("product_raw", PRODUCT_COLUMNS),
        _nulls_sql("order_raw", ORDER_COLUMNS),
    ]
)

CHECK_UNIQUE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {k} AS key_value, count(*) AS n FROM {t} WHERE {k} IS NOT NULL "
    f"GROUP BY {k} HAVING count(*) > 1"
    for t, k in (("user_raw", "user_id"), ("product_raw", "product_id"), ("order_raw", "order_id"))
)

CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{c}.{k}' AS relation, {k} AS key_value, count(*) AS n FROM {c} WHERE {k} IS NOT NULL "
    f"AND {k} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL) GROUP BY {k}"
    for c, k, p, pk in (
        ("order_raw", "user_id", "user_raw", "user_id"),
        ("order_item_raw", "order_id", "order_raw", "order_id"),
        ("order_item_raw", "product_id", "product_raw", "product_id"),
    )
)

CHECK_RANGES_SQL = (
    f"SELECT data, 'trimestre' AS column_name, trimestre AS value FROM ({star.CALENDAR_FROM_ORDERS_SQL}) "
    "WHERE trimestre NOT BETWEEN 1 AND 4 UNION ALL "
    f"SELECT data, 'semestre', semestre FROM ({star.CALENDAR_FROM_ORDERS_SQL}) WHERE semestre NOT BETWEEN 1 AND 2"
)

CHECK_TYPE_BOUNDS_SQL = (
    "SELECT * FROM ("
    + " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE length({c}) > {n}) AS violations FROM {t}"
        for t, c, n in (
            ("user_raw", "name", 100),
            ("user_raw", "email", 100),
            ("user_raw", "cpf", 14),
            ("product_raw", "name", 100),
            ("order_raw", "payment_status", 50),
            ("order_raw", "payment_method", 50),
            ("order_raw", "shipping_status", 50),
        )
    )
    + ") WHERE violations > 0"
)
