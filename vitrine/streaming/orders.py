"""Streaming jobs over arriving order versions and landed order files.

No job keeps orders in a state store. Every micro-batch is reduced and written
to a log partitioned by its id, overwriting only that partition, so a batch that
is replayed after a failure replaces its own output. The query checkpoint holds
the source's progress; a restart neither loses nor repeats rows.

* Current tables are published as versions. Each takes the version before and
  merges only the batches logged since, and becomes visible as a whole; a stop
  leaves the last one readable.
* Alerts for stalled orders carry over only the open versions of the last week
  from batch to batch.
* Landed order files are read whole, each once, and parsed as in the batch
  ingestion.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions import month_start, norm_status, parse_minute_time
from vitrine.functions import sql_fragments as q
from vitrine.schemas import LANDED_LINE, ORDER_RAW
from vitrine.sources import warehouse as wh
from vitrine.sources.files import LAKE_SCHEMA, content_lines
from vitrine.sources.landed import INGEST_LANDED_ORDERS_SQL, ORDERS, parse_landed

LATE_AFTER_HOURS = 168
STALLED_AFTER_HOURS = 168
ORDER_STATE = T.StructType([*ORDER_RAW.fields, T.StructField("received_rows", T.LongType())])
SIGHTING = T.StructType([T.StructField("month", T.DateType()), T.StructField("order_id", T.LongType())])
ALERT = "order_id bigint, ingested_at timestamp_ntz, shipping_status string, alert_at timestamp_ntz"


def replay_orders(orders: DataFrame, path: str) -> None:
    """Hand stored order versions to a stream at ``path``: files in the order of arrival.

    The stream takes files by their time of change, so that follows their place.
    """
    spark = orders.sparkSession
    before = set(wh.list_names(spark, path))
    orders.repartitionByRange("ingested_at").write.mode("append").option("compression", "zstd").parquet(path)
    wh.date_in_order(spark, [f"{path}/{name}" for name in wh.list_names(spark, path) if name not in before and name.endswith(".parquet")])


def read_order_stream(spark: SparkSession, path: str, files_per_batch: int = 1000) -> DataFrame:
    """Order versions arriving as Parquet files under ``path`` (declared schema)."""
    return spark.readStream.schema(ORDER_RAW).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def _log(batch: DataFrame, path: str, batch_id: int) -> None:
    rows = batch.withColumn("batch_id", F.lit(batch_id))
    rows.write.mode("overwrite").option("compression", "zstd").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def _start(df: DataFrame, writer: Callable[[DataFrame, int], None], checkpoint: str, once: bool) -> StreamingQuery:
    w = df.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="1 minute")
    return w.start()


def _publish_merged(spark: SparkSession, out_dir: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The current table under ``out_dir``, after merging the batches that ``log`` got since its last version."""
    root = f"{out_dir}/current"
    through = -1
    if wh.current_version(spark, root) is not None:
        through = wh.read_table(spark, root, "through").first()["batch_id"]
    logged = [int(n.removeprefix("batch_id=")) for n in wh.list_names(spark, f"{out_dir}/log") if n.startswith("batch_id=")]
    unmerged = [n for n in logged if n > through]
    if not logged and through < 0:
        return spark.createDataFrame([], schema)
    if unmerged:
        log = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])).parquet(f"{out_dir}/log")
        new = log.filter((F.col("batch_id") > through) & (F.col("batch_id") <= max(logged))).drop("batch_id")
        # A batch is logged merged, so a first one alone is the table as it is.
        alone = through < 0 and len(unmerged) == 1
        rows = new if alone else merge(wh.read_table(spark, root, "rows", schema).unionByName(new))
        mark = spark.createDataFrame([(max(logged),)], "batch_id bigint")
        wh.publish(spark, root, {"rows": rows, "through": mark})
    return wh.read_table(spark, root, "rows")


# Current version of every order.


def newest_versions(rows: DataFrame) -> DataFrame:
    """Each order's row with the greatest ingested_at, and how many rows were received for it."""
    newest = F.max_by(F.struct(*ORDER_RAW.fieldNames()[1:]), "ingested_at").alias("v")
    return rows.groupBy("order_id").agg(newest, F.sum("received_rows").alias("received_rows")).select("order_id", "v.*", "received_rows")


def start_order_state(stream: DataFrame, out_dir: str, once: bool = True) -> StreamingQuery:
    """Log the newest version of each order in every batch under ``out_dir``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        _log(newest_versions(batch.withColumn("received_rows", F.lit(1).cast("bigint"))), f"{out_dir}/log", batch_id)

    return _start(stream, write, f"{out_dir}/checkpoint", once)


def order_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """Bring the table of current orders up to date and return it, with ``received_rows``."""
    return _publish_merged(spark, out_dir, ORDER_STATE, newest_versions)


def shipping_status_counts(current: DataFrame) -> DataFrame:
    """Orders per current shipping status (trimmed, lower-cased; NULL its own group)."""
    return current.groupBy(norm_status("shipping_status").alias("status")).agg(F.count(F.lit(1)).alias("orders"))


# Orders per creation month, late rows set aside.


def start_monthly_orders(stream: DataFrame, out_dir: str, once: bool = True) -> StreamingQuery:
    """Log each batch's months and orders among on-time rows under ``out_dir/log``, late rows under ``out_dir/late``.

    A row is on time if it arrived at most 7 days after a valid creation time.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        created = parse_minute_time("created_at")
        on_time = F.coalesce(F.col("ingested_at") <= created + F.make_dt_interval(F.lit(0), F.lit(LATE_AFTER_HOURS)), F.lit(False))
        _log(batch.filter(on_time).select(month_start(created).alias("month"), "order_id").distinct(), f"{out_dir}/log", batch_id)
        _log(batch.filter(~on_time), f"{out_dir}/late", batch_id)

    return _start(stream, write, f"{out_dir}/checkpoint", once)


def monthly_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    """(month, orders): distinct on-time orders per creation month."""
    seen = _publish_merged(spark, out_dir, SIGHTING, DataFrame.distinct)
    return seen.groupBy("month").agg(F.count_distinct("order_id").alias("orders"))


# Orders without an update for a week.


def stalled_orders(rows: DataFrame) -> DataFrame:
    """Distinct versions (order_id, ingested_at, shipping_status) with what becomes of them at the latest arrival.

    ``state`` is 'alert' for an open version that stayed without a newer one
    for the whole time, 'waiting' for one whose time isn't over, else NULL.
    """
    after = F.make_dt_interval(F.lit(0), F.lit(STALLED_AFTER_HOURS))
    arrived = Window.partitionBy("order_id").orderBy("ingested_at")
    timed = rows.dropDuplicates(["order_id", "ingested_at"]).withColumn("alert_at", F.col("ingested_at") + after)
    timed, now = timed.withColumn("next", F.lead("ingested_at").over(arrived)), rows.agg(F.max("ingested_at")).scalar()
    is_open = ~F.coalesce(F.col("shipping_status").isin("delivered", "canceled"), F.lit(False))
    left_alone = is_open & (F.col("next").isNull() | (F.col("next") > F.col("alert_at")))
    state = F.when(left_alone & (now > F.col("alert_at")), "alert").when(left_alone & F.col("next").isNull(), "waiting")
    return timed.select("order_id", "ingested_at", "shipping_status", "alert_at", state.alias("state"))


def start_stalled_orders(stream: DataFrame, out_dir: str, once: bool = True) -> StreamingQuery:
    """Append an alert to ``out_dir/alerts`` for each open order version without an update for 7 days.

    Versions must arrive in the order of ``ingested_at``. Those whose time isn't
    over wait in ``out_dir/waiting/<batch>``, where the next batch finds them.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, waiting = batch.sparkSession, f"{out_dir}/waiting"
        before = [int(n) for n in wh.list_names(spark, waiting) if int(n) < batch_id]
        rows = batch.select("order_id", "ingested_at", norm_status("shipping_status").alias("shipping_status"))
        if before:
            rows = rows.unionByName(spark.read.parquet(f"{waiting}/{max(before)}").select(rows.columns))
        seen = stalled_orders(rows).filter("state is not null").persist()
        _log(seen.filter("state = 'alert'").drop("state"), f"{out_dir}/alerts", batch_id)
        seen.filter("state = 'waiting'").drop("state").write.mode("overwrite").parquet(f"{waiting}/{batch_id}")
        seen.unpersist()

    return _start(stream, write, f"{out_dir}/checkpoint", once)


def stalled_order_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every alert so far."""
    if not wh.exists(spark, f"{out_dir}/alerts"):
        return spark.createDataFrame([], ALERT)
    return spark.read.schema(f"{ALERT}, batch_id bigint").parquet(f"{out_dir}/alerts").drop("batch_id")


# Landed order files.


def read_landed_files(spark: SparkSession, lake_root: str, files_per_batch: int = 1000) -> DataFrame:
    """Whole landed files arriving under ``lake_root``: (file_name, content)."""
    wh.make_dirs(spark, lake_root)
    return (
        spark.readStream.schema(LAKE_SCHEMA)
        .option("wholetext", True)
        .option("maxFilesPerTrigger", files_per_batch)
        .format("text")
        .load(lake_root)
        .select("file_name", F.col("value").alias("content"))
    )


def start_landed_orders(files: DataFrame, out_dir: str, once: bool = True) -> StreamingQuery:
    """Parse arriving order files; log parsed lines, raw rows and quarantined lines."""
    columns = ORDERS.schema.fieldNames()

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_landed(content_lines(batch), ORDERS, keep_line=True)
        parsed.persist()
        _log(parsed.drop("line"), f"{out_dir}/parsed", batch_id)
        _log(parsed.filter("valid").select(*columns, "file_name", "line_no"), f"{out_dir}/raw", batch_id)
        _log(parsed.filter(~F.col("valid")).select("file_name", "line_no", "line"), f"{out_dir}/quarantine", batch_id)
        parsed.unpersist()

    return _start(files, write, f"{out_dir}/checkpoint", once)


def landed_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every parsed order line logged so far (file_name, line_no, valid, columns)."""
    if not wh.exists(spark, f"{out_dir}/parsed"):
        empty = spark.createDataFrame([], LANDED_LINE)
        return parse_landed(empty, ORDERS)
    return spark.read.parquet(f"{out_dir}/parsed").drop("batch_id")


# Reference SQL (DuckDB) for the tests: a stream ends with the result over the whole table.

STREAM_LANDED_ORDERS_SQL = INGEST_LANDED_ORDERS_SQL

STREAM_ORDER_STATE_SQL = f"SELECT * FROM {q.latest_orders()}"

STREAM_ORDER_STATE_RESTART_SQL = (
    f"SELECT o.*, n.received_rows FROM {q.latest_orders()} o "
    "JOIN (SELECT order_id, count(*) AS received_rows FROM order_raw GROUP BY 1) n USING (order_id)"
)

STREAM_SHIPPING_STATUS_COUNTS_SQL = f"SELECT {q.status('shipping_status')} AS status, count(*) AS orders FROM {q.latest_orders()} GROUP BY 1"

STREAM_MONTHLY_ORDERS_SQL = (
    f"SELECT {q.month('created_at')} AS month, count(DISTINCT order_id) AS orders FROM order_raw "
    f"WHERE {q.ts('created_at')} IS NOT NULL AND ingested_at <= {q.ts('created_at')} + INTERVAL 168 HOUR GROUP BY 1"
)

STREAM_STALLED_ORDERS_SQL = (
    f"WITH v AS (SELECT DISTINCT order_id, ingested_at, {q.status('shipping_status')} AS shipping_status FROM order_raw), "
    "n AS (SELECT *, ingested_at + INTERVAL 168 HOUR AS alert_at, lead(ingested_at) OVER (PARTITION BY order_id ORDER BY ingested_at) AS next FROM v) "
    "SELECT order_id, ingested_at, shipping_status, alert_at FROM n WHERE coalesce(shipping_status NOT IN ('delivered', 'canceled'), true) "
    "AND (next IS NULL OR next > alert_at) AND alert_at < (SELECT max(ingested_at) FROM order_raw)"
)
