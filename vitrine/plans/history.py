"""Keeping the version history of users as a table, one export at a time.

Each merge is one version folder under the history's root:

* ``changes``: the versions it added and the ones that they closed;
* ``open``: the current version of every user;
* ``late``: versions left out, with the reason.

The folder counts only once its commit marker is written, so a stop leaves the
history as it was, and a rerun merges the export again. Closed versions are
read from the changes of all merges and never written again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions import parse_day
from vitrine.functions import sql_fragments as q
from vitrine.operators.versions import USER_TIEBREAK
from vitrine.sources import warehouse as wh

HISTORY_COLUMNS = ("user_id", "version_no", "name", "email", "cpf", "valid_from", "valid_to", "is_current")
#: A version is a distinct row of the exports.
VERSION_KEY = ("user_id", "name", "email", "cpf", "entry_date", "entry_time", "update_date")
STORED = (
    "user_id bigint, name string, email string, cpf string, entry_date string, entry_time string, update_date string, "
    "valid_from date, version_no int, valid_to date, is_current boolean"
)
LATE = "dated before the user's last version"


def _same(left: DataFrame, right: DataFrame, columns: tuple[str, ...]) -> Column:
    """Whether both rows agree on ``columns``, where NULL equals NULL."""
    same = F.lit(True)
    for c in columns:
        same = same & left[c].eqNullSafe(right[c])
    return same


def _stored(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The rows of one table from all merges, or none."""
    paths = [f"{root}/versions/{v}/{table}" for v in wh.committed_versions(spark, root)]
    return spark.read.schema(STORED).parquet(*paths) if paths else spark.createDataFrame([], STORED)


def merge_user_history(spark: SparkSession, root: str, export: DataFrame) -> DataFrame:
    """Merge a user export into the history at ``root``; returns the whole history.

    Versions that the history has change nothing. Others follow the user's
    last version, in the order of their dates, unless they are dated before
    it; such late ones stay out. Users that the export lacks stay as they are.
    """
    current = wh.read_table(spark, root, "open", spark.createDataFrame([], STORED).schema)
    known = _stored(spark, root, "changes").select(*VERSION_KEY).unionByName(_stored(spark, root, "late").select(*VERSION_KEY))
    arriving = export.select(*VERSION_KEY).distinct()
    arriving = arriving.join(known, _same(arriving, known, VERSION_KEY), "left_anti").withColumn("valid_from", parse_day("update_date"))

    last = current.select(F.col("user_id"), F.col("valid_from").alias("last_from"), F.col("version_no").alias("last_no"))
    placed = arriving.join(last, _same(arriving, last, ("user_id",)), "left").drop(last["user_id"])
    late = F.col("last_from").isNotNull() & (F.col("valid_from").isNull() | (F.col("valid_from") < F.col("last_from")))
    by_date = Window.partitionBy("user_id").orderBy(F.asc_nulls_first("valid_from"), *map(F.asc_nulls_first, USER_TIEBREAK))
    added = placed.filter(~late).withColumn("version_no", F.coalesce("last_no", F.lit(0)) + F.row_number().over(by_date))
    added = added.select(*VERSION_KEY, "valid_from", "version_no")

    users = added.select("user_id").distinct()
    followed = current.join(users, _same(current, users, ("user_id",)), "left_semi").select(*added.columns)
    by_number = Window.partitionBy("user_id").orderBy("version_no")
    changes = (
        followed.unionByName(added)
        .withColumn("valid_to", F.lead("valid_from").over(by_number))
        .withColumn("is_current", F.lead("version_no").over(by_number).isNull())
    )
    version = wh.new_version()
    wh.stage_tables(root, version, {"changes": changes, "late": placed.filter(late).select(*VERSION_KEY, "valid_from", F.lit(LATE).alias("reason"))})
    changes = spark.read.schema(STORED).parquet(f"{root}/versions/{version}/changes")
    untouched = current.join(changes, _same(current, changes, ("user_id",)), "left_anti")
    wh.stage_tables(root, version, {"open": untouched.unionByName(changes.filter("is_current"))})
    wh.commit(spark, root, version)
    return read_history(spark, root)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """All versions, closed and open, with the history's columns."""
    closed = _stored(spark, root, "changes").filter("not is_current")
    return closed.unionByName(wh.read_table(spark, root, "open", closed.schema)).select(*HISTORY_COLUMNS)


# Reference SQL (DuckDB) for the tests.

_DAY = q.day("update_date")
_ORDER = f"{_DAY} NULLS FIRST, " + ", ".join(f"{c} NULLS FIRST" for c in USER_TIEBREAK)

USER_HISTORY_TWO_EXPORTS_SQL = (
    f"WITH a AS (SELECT *, {_DAY} AS valid_from, row_number() OVER (PARTITION BY user_id ORDER BY {_ORDER}) AS version_no "
    "FROM (SELECT DISTINCT * FROM user_raw)), "
    "l AS (SELECT user_id, max(version_no) AS last_no, max_by(coalesce(valid_from, DATE '0001-01-01'), version_no) AS last_from FROM a GROUP BY 1), "
    f"n AS (SELECT n.*, {_DAY} AS valid_from, coalesce(last_no, 0) + row_number() OVER (PARTITION BY n.user_id ORDER BY {_ORDER}) AS version_no "
    "FROM (SELECT * FROM user_next_raw EXCEPT SELECT * FROM user_raw) n LEFT JOIN l USING (user_id) "
    f"WHERE last_from IS NULL OR coalesce({_DAY}, DATE '0001-01-01') >= last_from), "
    "v AS (SELECT * FROM a UNION ALL BY NAME SELECT * FROM n) "
    "SELECT user_id, CAST(version_no AS INTEGER) AS version_no, name, email, cpf, valid_from, lead(valid_from) OVER w AS valid_to, "
    "lead(1) OVER w IS NULL AS is_current FROM v WINDOW w AS (PARTITION BY user_id ORDER BY version_no)"
)
