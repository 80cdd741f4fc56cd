"""Keeping an order table current: incremental appends, key upserts, daily refresh.

* :func:`incremental_append` appends source rows created after the latest
  creation time already in the target (a scalar subquery, no join).
* :func:`upsert_by_key` replaces target rows that share a key with the batch
  (anti-join plus union) and writes the result as a new version.
* :func:`daily_order_refresh` merges each ingestion day's rows into the
  current table, in day order, recording finished days so a stopped run
  resumes at the first unfinished day and a repeated day changes nothing.

Merging "latest version per order" is associative and idempotent, so all
pending days are merged at once, with one scan and one rewrite of the table.
Only if that fails do the days go one by one, which keeps every day before
the failing one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import parse_minute_time
from vitrine.operators.versions import latest_orders
from vitrine.schemas import ORDER_RAW
from vitrine.sources import warehouse as wh


DAY_LOG = "day date, version string"


def new_rows_after(source: DataFrame, target: DataFrame, time_col: str = "created_at") -> DataFrame:
    """Source rows whose parsed ``time_col`` is strictly after the target's latest.

    Rows without a valid time are never taken. A target with no valid time
    takes every source row, as a first run does.
    """
    bound = target.agg(F.max(parse_minute_time(time_col))).scalar()
    t = parse_minute_time(time_col)
    return source.filter(F.when(bound.isNull(), F.lit(True)).otherwise(t.isNotNull() & (t > bound)))


def incremental_append(spark: SparkSession, source: DataFrame, target_path: str, delta_path: str) -> DataFrame:
    """Append the new rows of ``source`` to the Parquet table at ``target_path``.

    The rows taken are first written to ``delta_path`` (so the result does not
    change once the target has grown) and then appended; they are returned.
    """
    target = (
        spark.read.parquet(target_path)
        if wh.exists(spark, f"{target_path}/_SUCCESS")
        else spark.createDataFrame([], source.schema)
    )
    new_rows_after(source, target).write.mode("overwrite").parquet(delta_path)
    delta = spark.read.parquet(delta_path)
    delta.write.mode("append").parquet(target_path)
    return delta


def incremental_order_load(spark: SparkSession, orders: DataFrame, cutoff: dt.datetime, out_dir: str) -> DataFrame:
    """Two runs over the order export split at ``cutoff`` (by ingested_at).

    Run 1 loads every row ingested before the cutoff into an empty target;
    run 2 appends the later rows created after the target's latest order.
    Returns the rows run 2 appended.
    """
    target = f"{out_dir}/orders"
    c = F.lit(cutoff).cast("timestamp_ntz")
    incremental_append(spark, orders.filter(F.col("ingested_at") < c), target, f"{out_dir}/delta/run1")
    return incremental_append(spark, orders.filter(F.col("ingested_at") >= c), target, f"{out_dir}/delta/run2")


def upsert_by_key(current: DataFrame, batch: DataFrame, key: str = "order_id") -> DataFrame:
    """``current`` rows whose key is not in ``batch``, plus every ``batch`` row."""
    return current.join(batch.select(key), key, "left_anti").unionByName(batch)


def upsert_orders_by_key(spark: SparkSession, orders: DataFrame, cutoff: dt.datetime, root: str) -> DataFrame:
    """Current order table built before ``cutoff``, then merged with the later batch.

    The target (latest version per order among rows ingested before the
    cutoff) is published as one version; the merged table as the next.
    """
    c = F.lit(cutoff).cast("timestamp_ntz")
    wh.publish(spark, root, {"orders": latest_orders(orders.filter(F.col("ingested_at") < c))})
    batch = latest_orders(orders.filter(F.col("ingested_at") >= c))
    merged = upsert_by_key(wh.read_table(spark, root, "orders"), batch)
    wh.publish(spark, root, {"orders": merged})
    return wh.read_table(spark, root, "orders")


def merge_latest(current: DataFrame, arriving: DataFrame) -> DataFrame:
    """Each order's latest version over the current table and arriving rows."""
    return latest_orders(current.unionByName(arriving))


def finished_days(spark: SparkSession, root: str) -> set[dt.date]:
    """Days recorded as merged into the current table."""
    if not wh.list_names(spark, f"{root}/days"):
        return set()
    rows = spark.read.schema(DAY_LOG).parquet(f"{root}/days").select("day").distinct().collect()
    return {r["day"] for r in rows}


def ingestion_days(orders: DataFrame) -> list[dt.date]:
    """The distinct ingestion dates, ascending (one small row per day)."""
    days = orders.select(F.to_date("ingested_at").alias("day")).distinct().orderBy("day").collect()
    return [r["day"] for r in days]


def refresh_days(spark: SparkSession, orders: DataFrame, root: str, days: Sequence[dt.date]) -> None:
    """Merge the rows ingested on ``days`` into the current table and record the days."""
    current = wh.read_table(spark, root, "orders", ORDER_RAW)
    first, end = (F.lit(str(d)).cast("timestamp_ntz") for d in (min(days), max(days) + dt.timedelta(days=1)))
    arriving = orders.filter((F.col("ingested_at") >= first) & (F.col("ingested_at") < end))  # reaches the scan
    arriving = arriving.filter(F.to_date("ingested_at").isin(list(days)))
    version = wh.publish(spark, root, {"orders": merge_latest(current, arriving)})
    spark.createDataFrame([(d, version) for d in days], DAY_LOG).coalesce(1).write.mode(
        "append"
    ).parquet(f"{root}/days")


def daily_order_refresh(spark: SparkSession, orders: DataFrame, root: str, until: dt.date | None = None) -> DataFrame:
    """Bring the current order table under ``root`` up to date.

    Merges the unfinished ingestion days up to ``until`` and records them. If
    that fails they are retried once each, in ascending order; the first day
    that fails again ends the run, and the next run resumes there. Returns the
    current table.
    """
    done = finished_days(spark, root)
    pending = [d for d in ingestion_days(orders) if d not in done and (until is None or d <= until)]
    if pending:
        try:
            refresh_days(spark, orders, root, pending)
        except Exception:
            for day in pending:
                refresh_days(spark, orders, root, [day])
    return wh.read_table(spark, root, "orders", ORDER_RAW)


# Reference SQL (DuckDB) for the tests.

_LATEST_ALL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) "
    "AS rn FROM order_raw) WHERE rn = 1"
)

UPSERT_ORDERS_BY_KEY_SQL = _LATEST_ALL
DAILY_ORDER_REFRESH_SQL = _LATEST_ALL

_TS = (
    "(CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(created_at, '%Y-%m-%d %H:%M') END)"
)

INCREMENTAL_ORDER_LOAD_SQL = (
    f"SELECT * FROM order_raw WHERE ingested_at >= TIMESTAMP '2025-07-01 00:00:00' AND {_TS} > "
    f"(SELECT max({_TS}) FROM order_raw WHERE ingested_at < TIMESTAMP '2025-07-01 00:00:00')"
)
