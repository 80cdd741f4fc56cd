"""Picking current versions out of repeated exports, and version histories.

Orders arrive in several versions (one row each, told apart by
``ingested_at``); users are exported again with later ``update_date``.
"Latest per key" is a ``row_number() = 1`` window filter: Spark plans it as a
partial per-partition top-1 (WindowGroupLimit) before the shuffle on the key,
then a final top-1, so the shuffle carries at most one row per key and map
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import parse_day
from vitrine.functions import sql_fragments as q

USER_TIEBREAK = ("email", "cpf", "name", "entry_date", "entry_time")


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row per ``keys`` under ``order`` (ties: any one of the tied rows)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_orders(orders: DataFrame) -> DataFrame:
    """Each order's latest version: its row with the greatest ingested_at.

    Rows equal in (order_id, ingested_at) are identical copies, so the pick
    is deterministic.
    """
    return latest_by(orders, ["order_id"], [F.col("ingested_at").desc()])


def latest_user_records(users: DataFrame) -> DataFrame:
    """Each user's current record: latest valid update_date, NULL oldest.

    Ties go to the greatest email, cpf, name, entry_date, entry_time as text
    (NULL lowest).
    """
    order = [parse_day("update_date").desc_nulls_last()] + [
        F.col(c).desc_nulls_last() for c in USER_TIEBREAK
    ]
    return latest_by(users, ["user_id"], order)


def user_dimension_history(users: DataFrame) -> DataFrame:
    """Every distinct exported version of each user, numbered, with validity.

    Versions are ordered by update_date (as a date, NULL first), then email,
    cpf, name, entry_date, entry_time (NULL first). A version is valid from
    its update_date until the next version's; the last one is current.
    """
    valid_from = parse_day("update_date")
    w = Window.partitionBy("user_id").orderBy(
        valid_from.asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in USER_TIEBREAK]
    )
    return (
        users.distinct()
        .withColumn("valid_from", valid_from)
        .withColumn("version_no", F.row_number().over(w))
        .withColumn("valid_to", F.lead("valid_from").over(w))
        .withColumn("is_current", F.lead("version_no").over(w).isNull())
        .select("user_id", "version_no", "name", "email", "cpf", "valid_from", "valid_to", "is_current")
    )


# Reference SQL (DuckDB) for the tests.

_USER_ORDER_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in USER_TIEBREAK)
_USER_ORDER_ASC = ", ".join(f"{c} ASC NULLS FIRST" for c in USER_TIEBREAK)

LATEST_USER_RECORDS_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY "
    f"{q.day('update_date')} DESC NULLS LAST, {_USER_ORDER_DESC}) AS rn FROM user_raw) WHERE rn = 1"
)

USER_DIMENSION_HISTORY_SQL = (
    "SELECT user_id, CAST(row_number() OVER w AS INTEGER) AS version_no, name, email, cpf, "
    f"{q.day('update_date')} AS valid_from, lead({q.day('update_date')}) OVER w AS valid_to, "
    "lead(1) OVER w IS NULL AS is_current FROM (SELECT DISTINCT * FROM user_raw) "
    f"WINDOW w AS (PARTITION BY user_id ORDER BY {q.day('update_date')} ASC NULLS FIRST, {_USER_ORDER_ASC})"
)
