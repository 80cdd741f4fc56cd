"""The daily batch job: clean the three exports, store them, write the reports.

Cleaned tables are written once and the reports are computed from the
written orders, so the cleaning work is not repeated per report. Every output
is replaced as a whole (overwrite), so a rerun after a failed or stopped run
leaves identical outputs.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import sql_fragments as q
from vitrine.operators import cleaning, reports
from vitrine.schemas import RAW_SCHEMAS
from vitrine.sources import tables
from vitrine.sources.files import read_csv, write_csv
from vitrine.sources.landed import INGEST_LANDED_ORDERS_SQL, INGEST_LANDED_PRODUCTS_SQL, INGEST_LANDED_USERS_SQL, KINDS, parse_landed

REPORTS = ("orders_by_month", "revenue_by_payment", "orders_by_status")


def report_rows(name: str, report: DataFrame) -> DataFrame:
    """A report as (report, grp, value) rows: its key as text and its number."""
    key, value = report.columns
    return report.select(
        F.lit(name).alias("report"),
        F.col(key).cast("string").alias("grp"),
        F.col(value).cast("decimal(20,2)").alias("value"),
    )


def write_outputs(cleaned: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Store cleaned users, products and orders and the reports over the orders; returns all report rows.

    Writes ``processed/<name>`` as Parquet and ``reports/<name>`` as CSV with a header.
    """
    for name, df in cleaned.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/processed/{name}")
    orders = cleaned["orders"].sparkSession.read.parquet(f"{out_dir}/processed/orders")
    rows = []
    for name in REPORTS:
        # A report has one row per month, method or status: small by construction.
        report = getattr(reports, name)(orders).persist()
        write_csv(report, f"{out_dir}/reports/{name}", single_file=True)
        rows.append(report_rows(name, report))
    return reduce(DataFrame.unionByName, rows)


def run_etl(spark: SparkSession, source: str, out_dir: str, csv: bool = False) -> DataFrame:
    """Clean the exports in ``source``, write them and the reports under ``out_dir``.

    Returns all report rows. With ``csv`` the exports are ``<table>.csv``
    files instead of Parquet.
    """

    def export(name: str) -> DataFrame:
        return read_csv(spark, f"{source}/{name}.csv", RAW_SCHEMAS[name]) if csv else tables.read_raw(spark, source, name)

    cleaned = {
        "users": cleaning.clean_users(export("user_raw")),
        "products": cleaning.clean_products(export("product_raw")),
        "orders": cleaning.clean_orders(export("order_raw")),
    }
    return write_outputs(cleaned, out_dir)


def run_etl_from_csv(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """The daily batch over all landed CSV files, given as their lines (file_name, line_no, line).

    Invalid lines are set aside under ``landed`` with file name and line
    number. Returns the report rows and, as report 'cleaned_rows', the numbers
    of cleaned users, products and orders. A rerun replaces all outputs.
    """
    rules = {"users": ("user_raw", cleaning.clean_users), "products": ("produtos_raw", cleaning.clean_products), "orders": ("pedidos_raw", cleaning.clean_orders)}
    cleaned = {}
    for name, (kind, rule) in rules.items():
        parsed = parse_landed(lines, KINDS[kind], keep_line=True).withColumn("rejected", ~F.col("valid"))
        parsed.drop("valid").write.mode("overwrite").partitionBy("rejected").parquet(f"{out_dir}/landed/{kind}")
        stored = spark.read.schema(parsed.drop("valid").schema).parquet(f"{out_dir}/landed/{kind}")
        cleaned[name] = rule(stored.filter("not rejected").select(*KINDS[kind].schema.fieldNames()))
    rows = write_outputs(cleaned, out_dir)
    for name in rules:
        count = F.count("*").cast("decimal(20,2)").alias("value")
        number = spark.read.parquet(f"{out_dir}/processed/{name}").agg(count)
        rows = rows.unionByName(number.select(F.lit("cleaned_rows").alias("report"), F.lit(name).alias("grp"), "value"))
    return rows


# Reference SQL (DuckDB) for the tests.


def _landed(clean: str, raw: str, landed: str) -> str:
    """A cleaning query over the valid lines of the landed files instead of the raw table."""
    return clean.replace(f"FROM {raw} WHERE", f"FROM ({landed}) WHERE valid AND")


_ORDERS = cleaning.CLEAN_ORDERS_SQL.replace("order_id, ", "").replace("order_id IS NOT NULL AND ", "")
_ORDERS = _ORDERS.replace(", ingested_at FROM", " FROM").replace(" AND ingested_at IS NOT NULL", "")

RUN_ETL_FROM_CSV_SQL = (
    f"WITH o AS ({_landed(_ORDERS, 'order_raw', INGEST_LANDED_ORDERS_SQL)}), u AS ({_landed(cleaning.CLEAN_USERS_SQL, 'user_raw', INGEST_LANDED_USERS_SQL)}), "
    f"p AS ({_landed(cleaning.CLEAN_PRODUCTS_SQL, 'product_raw', INGEST_LANDED_PRODUCTS_SQL)}), "
    f"r AS (SELECT 'orders_by_month' AS report, strftime({q.ts('created_at')}, '%Y-%m') AS grp, count(*) AS value FROM o WHERE {q.ts('created_at')} IS NOT NULL GROUP BY 2 "
    "UNION ALL SELECT 'revenue_by_payment', payment_method, sum(total) FROM o GROUP BY 2 "
    "UNION ALL SELECT 'orders_by_status', shipping_status, count(*) FROM o GROUP BY 2 "
    "UNION ALL SELECT 'cleaned_rows', 'users', count(*) FROM u UNION ALL SELECT 'cleaned_rows', 'products', count(*) FROM p "
    "UNION ALL SELECT 'cleaned_rows', 'orders', count(*) FROM o) SELECT report, grp, CAST(value AS DECIMAL(20,2)) AS value FROM r"
)
