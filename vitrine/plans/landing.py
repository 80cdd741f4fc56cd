"""Ingesting landed CSV files: parse, quarantine bad lines, append good rows.

Each run parses the landed lines once into a staged table, then appends the
valid rows (with their file name and line number) to the raw table of their
kind and the invalid lines, with the reason, to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources.landed import KINDS, parse_landed


def ingest_landed(spark: SparkSession, lines: DataFrame, kind: str, out_dir: str) -> DataFrame:
    """Parse the landed files of ``kind`` ('user_raw', 'produtos_raw', 'pedidos_raw').

    Writes ``raw/<kind>`` (valid rows, appended) and ``quarantine/<kind>``
    (invalid lines, appended) under ``out_dir`` and returns every parsed line
    as (file_name, line_no, valid, <typed columns>).
    """
    spec = KINDS[kind]
    staged_path = f"{out_dir}/staged/{kind}"
    parse_landed(lines, spec, keep_line=True).write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    columns = spec.schema.fieldNames()
    staged.filter("valid").select(*columns, "file_name", "line_no").write.mode("append").parquet(
        f"{out_dir}/raw/{kind}"
    )
    staged.filter(~F.col("valid")).select(
        "file_name", "line_no", "line", F.lit("malformed line").alias("reason")
    ).write.mode("append").parquet(f"{out_dir}/quarantine/{kind}")
    return staged.drop("line")
