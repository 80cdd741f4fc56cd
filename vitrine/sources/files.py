"""CSV and text files: export readers and writers, and the lake folder.

CSV is read as text with a declared schema and converted afterwards, so
'NA'-style tokens become NULL the way the exports mean them. Writers replace
old output and keep white space as it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.sources import warehouse as wh

NULL_TOKENS = ("", "NA", "null")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    null_tokens: Sequence[str] = NULL_TOKENS,
    multiline: bool = False,
) -> DataFrame:
    """Read comma-separated UTF-8 files with a header into ``schema``.

    Fields are read as text first; tokens in ``null_tokens`` become NULL and
    the rest are cast to their declared types (a bad value becomes NULL).
    ``multiline`` allows quoted newlines but stops Spark from splitting files.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (
        spark.read.schema(text_schema)
        .options(header=True, escape='"', multiLine=multiline, encoding="UTF-8", mode="PERMISSIVE")
        .csv(path)
    )
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        c = F.when(~c.isin(*null_tokens), c)
        cols.append((c if isinstance(f.dataType, T.StringType) else c.try_cast(f.dataType)).alias(f.name))
    return raw.select(*cols)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header, replacing old output at ``path``.

    ``single_file`` gathers the rows into one file; use it only for small
    results such as reports.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .options(
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        .csv(path)
    )


def file_contents(lines: DataFrame) -> DataFrame:
    """(file_name, content, n_lines): each file's lines in order, each ending in '\\n'.

    A file is one value, so its lines are gathered into one row; files are
    spread over tasks by name. A NULL line counts as an empty one.
    """
    ordered = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    return lines.groupBy("file_name").agg(
        F.array_join(F.transform(ordered, lambda r: F.concat(F.coalesce(r["line"], F.lit("")), F.lit("\n"))), "").alias("content"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def lake_land(files: DataFrame, lake_root: str) -> None:
    """Write each file's content under ``lake_root``, replacing older copies.

    Files are stored one per ``file_name=<name>`` folder (Spark escapes the
    name); only the folders of files being landed are replaced.
    """
    body = F.expr("substring(content, 1, length(content) - 1)")
    (
        files.select(body.alias("value"), "file_name")
        .repartition("file_name")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_name")
        .text(lake_root)
    )


LAKE_SCHEMA = T.StructType(
    [T.StructField("value", T.StringType()), T.StructField("file_name", T.StringType())]
)


def lake_scan(spark: SparkSession, lake_root: str) -> DataFrame:
    """(file_name, content, n_lines) for every file landed under ``lake_root``.

    Each file is read whole; only the lake's own file folders are listed. An
    empty lake, or none at all, has no files.
    """
    if not any(name.startswith("file_name=") for name in wh.list_names(spark, lake_root)):
        return spark.createDataFrame([], "file_name string, content string, n_lines bigint")
    files = spark.read.schema(LAKE_SCHEMA).option("basePath", lake_root).text(f"{lake_root}/file_name=*", wholetext=True)
    return files.select(
        "file_name",
        F.col("value").alias("content"),
        (F.size(F.split("value", "\n")) - 1).cast("bigint").alias("n_lines"),
    )


def content_lines(files: DataFrame) -> DataFrame:
    """(file_name, line_no, line) from whole-file content, line numbers from 1."""
    exploded = files.select("file_name", "content", F.posexplode(F.split("content", "\n")).alias("pos", "line"))
    # The piece after the final newline is not a line.
    n = F.size(F.split("content", "\n")) - 1
    return exploded.filter(F.col("pos") < n).select(
        "file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"
    )
