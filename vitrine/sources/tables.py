"""Reading the raw exports with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.schemas import RAW_SCHEMAS


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` stored as ``<folder>/<name>.parquet``.

    The schema is declared, so types can't change silently. A declared column
    that the file lacks raises ``ValueError``; it would otherwise read as NULL.
    """
    path, schema = f"{folder.rstrip('/')}/{name}.parquet", RAW_SCHEMAS[name]
    if missing := set(schema.fieldNames()) - set(spark.read.parquet(path).columns):
        raise ValueError(f"{path} lacks columns: {', '.join(sorted(missing))}")
    return spark.read.schema(schema).parquet(path)


def users(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "user_raw")


def next_users(spark: SparkSession, folder: str) -> DataFrame:
    """The user export that follows the one of ``users``."""
    return read_raw(spark, folder, "user_next_raw")


def products(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "product_raw")


def orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "order_raw")


def order_items(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "order_item_raw")


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "landed_line")
