"""Versioned Parquet tables published together.

A set of tables (the star schema, the current order table) is written into
a new version folder; the version becomes current only when a commit marker
is written after every table and check has succeeded. Readers take the
newest committed version, so a stopped or failed run never exposes a half
load, and older versions stay untouched.

Only folder listing runs on the driver (Hadoop FileSystem metadata); data is
always written and read by Spark tasks.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly under ``folder`` (none if it is absent)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) if absent, so a stream can watch an empty folder."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def date_in_order(spark: SparkSession, paths: list[str]) -> None:
    """Set the files' times of change to successive milliseconds up to now, in the order given."""
    now = int(dt.datetime.now(dt.timezone.utc).timestamp() * 1000)
    for place, path in enumerate(paths, now - len(paths) + 1):
        fs, p = _fs(spark, path)
        fs.setTimes(p, place, -1)


def new_version() -> str:
    """A version name that sorts after every earlier one."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def stage_tables(root: str, version: str, tables: Mapping[str, DataFrame]) -> None:
    """Write every table of one version (not yet visible to readers)."""
    for name, df in tables.items():
        df.write.mode("overwrite").option("compression", "zstd").parquet(f"{root}/versions/{version}/{name}")


def commit(spark: SparkSession, root: str, version: str) -> None:
    """Make ``version`` current by writing its commit marker."""
    marker = spark.createDataFrame([(version,)], "version string")
    marker.coalesce(1).write.mode("overwrite").parquet(f"{root}/commits/{version}")


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """The names of all committed versions under ``root``, oldest first."""
    return [v for v in list_names(spark, f"{root}/commits") if exists(spark, f"{root}/commits/{v}/_SUCCESS")]


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed version under ``root``, if any."""
    done = committed_versions(spark, root)
    return done[-1] if done else None


def table_paths(spark: SparkSession, root: str, version: str, name: str) -> list[str]:
    """The folders that make up table ``name`` of a version: its own, and those it takes over from earlier ones."""
    base = f"{root}/versions"
    own = [f"{base}/{version}/{name}"] if exists(spark, f"{base}/{version}/{name}") else []
    if not exists(spark, f"{base}/{version}/taken_over"):
        return own
    # A row for each earlier version that a table still has rows in.
    earlier = spark.read.parquet(f"{base}/{version}/taken_over").filter(F.col("table_name") == name).collect()
    return own + [f"{base}/{r.version}/{name}" for r in earlier]


def take_over(spark: SparkSession, root: str, version: str, names: Iterable[str]) -> None:
    """Let ``version`` hold all rows of the current version's tables ``names`` without writing them again."""
    current, rows = current_version(spark, root), []
    for name in names:
        rows += [(name, path.split("/")[-2]) for path in table_paths(spark, root, current, name)]
    stage_tables(root, version, {"taken_over": spark.createDataFrame(rows, "table_name string, version string").coalesce(1)})


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Table ``name`` of the current version; empty with ``schema`` if none is committed."""
    version = current_version(spark, root)
    if version is None:
        if schema is None:
            raise FileNotFoundError(f"no committed version under {root}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*table_paths(spark, root, version, name))


def publish(spark: SparkSession, root: str, tables: Mapping[str, DataFrame]) -> str:
    """Stage and commit ``tables`` as one new version; returns its name."""
    version = new_version()
    stage_tables(root, version, tables)
    commit(spark, root, version)
    return version
