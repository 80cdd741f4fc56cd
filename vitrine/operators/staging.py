"""Staging models and marts built from the raw exports.

Staging keeps rows by simple rules and normalises text; marts add typed
dates, price tiers and the buyer's name. These rules differ on purpose from
the cleaning job's (``vitrine.operators.cleaning``): word case starts a word
after any character that is not a letter or digit, and e-mails are only
trimmed and lower-cased, not validated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import digits_only, parse_day, word_case
from vitrine.functions import sql_fragments as q


def _email_lower(c: str) -> Column:
    # F.trim removes U+0020 only, as the model specifies.
    return F.lower(F.trim(F.col(c)))


def stg_users(users: DataFrame, require_cpf: bool = True) -> DataFrame:
    """Users with an e-mail (and, by default, an 11-digit CPF), text normalised."""
    cpf = digits_only("cpf")
    keep = F.col("email").isNotNull()
    if require_cpf:
        keep = keep & (F.length(cpf) == 11)
    return users.filter(keep).select(
        "user_id",
        word_case("name").alias("name"),
        "entry_date",
        "entry_time",
        "update_date",
        _email_lower("email").alias("email"),
        cpf.alias("cpf"),
    )


def stg_users_lenient(users: DataFrame) -> DataFrame:
    """As :func:`stg_users`, without the CPF length filter."""
    return stg_users(users, require_cpf=False)


def stg_products(products: DataFrame) -> DataFrame:
    """Named products with word-cased name and description.

    ``category`` and ``updated_at`` are part of the model but absent from the
    export; they are typed NULL strings.
    """
    return products.filter(F.col("name").isNotNull()).select(
        "product_id",
        word_case("name").alias("name"),
        word_case("description").alias("description"),
        "price",
        F.lit(None).cast("string").alias("category"),
        "created_at",
        F.lit(None).cast("string").alias("updated_at"),
    )


def stg_orders(orders: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Orders with a buyer and a positive total, flagged paid and delivered.

    Flags compare the status text exactly by default; ``ignore_case`` compares
    trimmed, lower-cased text instead.
    """

    def flag(c: str, value: str) -> Column:
        col = F.lower(F.trim(F.col(c))) if ignore_case else F.col(c)
        return F.coalesce(col == F.lit(value), F.lit(False))

    return orders.filter(F.col("user_id").isNotNull() & (F.col("total") > 0)).select(
        *orders.columns,
        flag("payment_status", "paid").alias("is_paid"),
        flag("shipping_status", "delivered").alias("is_delivered"),
    )


def dim_users(staged_users: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Staged users with typed dates and days since registration on ``as_of``.

    ``as_of`` defaults to today; pass a fixed date for repeatable output.
    """
    ref = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    entry = parse_day("entry_date")
    return staged_users.select(
        "user_id",
        "name",
        "email",
        "cpf",
        entry.alias("entry_date"),
        parse_day("update_date").alias("update_date"),
        F.datediff(ref, entry).alias("days_since_registration"),
    )


def price_tier(price: Column) -> Column:
    """'Low' below 50, 'Medium' from 50 to below 200, else 'High' (NULL too)."""
    return F.when(price < 50, "Low").when(price < 200, "Medium").otherwise("High")


def dim_products(staged_products: DataFrame) -> DataFrame:
    """Staged products with their price tier."""
    return staged_products.withColumn("price_tier", price_tier(F.col("price")))


def fct_orders(staged_orders: DataFrame, users_mart: DataFrame) -> DataFrame:
    """Staged orders with the buyer's name and e-mail; unknown buyers stay.

    A left join on user_id: every matching mart row gives one output row.
    Catalyst broadcasts the user side only when its measured size is under
    the broadcast threshold; otherwise both sides shuffle on user_id and
    adaptive execution splits skewed (heavy-buyer) partitions.
    """
    users = users_mart.select(
        "user_id", F.col("name").alias("user_name"), F.col("email").alias("user_email")
    )
    return staged_orders.join(users, "user_id", "left").select(
        "order_id",
        "user_id",
        F.col("created_at").alias("order_date"),
        "items",
        F.col("total").alias("order_total"),
        "payment_status",
        "payment_method",
        "payment_date",
        "shipping_status",
        "is_paid",
        "is_delivered",
        "user_name",
        "user_email",
    )


# Reference SQL (DuckDB) for the tests.

_STG_USERS_SELECT = (
    f"SELECT user_id, {q.word('name')} AS name, entry_date, entry_time, update_date, "
    f"lower(trim(email, ' ')) AS email, {q.digits('cpf')} AS cpf FROM user_raw WHERE email IS NOT NULL"
)

STG_USERS_SQL = _STG_USERS_SELECT + f" AND length({q.digits('cpf')}) = 11"

STG_USERS_LENIENT_SQL = _STG_USERS_SELECT

STG_PRODUCTS_SQL = (
    f"SELECT product_id, {q.word('name')} AS name, {q.word('description')} AS description, price, "
    "CAST(NULL AS VARCHAR) AS category, created_at, CAST(NULL AS VARCHAR) AS updated_at "
    "FROM product_raw WHERE name IS NOT NULL"
)

STG_ORDERS_SQL = (
    "SELECT *, coalesce(payment_status = 'paid', false) AS is_paid, "
    "coalesce(shipping_status = 'delivered', false) AS is_delivered "
    "FROM order_raw WHERE user_id IS NOT NULL AND total > 0"
)

DIM_USERS_SQL = (
    f"SELECT user_id, name, email, cpf, {q.day('entry_date')} AS entry_date, "
    f"{q.day('update_date')} AS update_date, "
    f"CAST(DATE '2026-01-01' - {q.day('entry_date')} AS INTEGER) AS days_since_registration "
    f"FROM ({STG_USERS_SQL})"
)

DIM_PRODUCTS_SQL = (
    "SELECT *, CASE WHEN price < 50 THEN 'Low' WHEN price < 200 THEN 'Medium' ELSE 'High' END "
    f"AS price_tier FROM ({STG_PRODUCTS_SQL})"
)

FCT_ORDERS_SQL = (
    "SELECT o.order_id, o.user_id, o.created_at AS order_date, o.items, o.total AS order_total, "
    "o.payment_status, o.payment_method, o.payment_date, o.shipping_status, o.is_paid, "
    "o.is_delivered, u.name AS user_name, u.email AS user_email "
    f"FROM ({STG_ORDERS_SQL}) o LEFT JOIN ({DIM_USERS_SQL}) u ON o.user_id = u.user_id"
)
