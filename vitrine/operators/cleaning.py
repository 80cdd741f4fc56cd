"""Cleaning of the raw exports, as the daily batch job does it.

Each cleaner first drops rows with any missing value, then rewrites columns
in place. Invalid values become NULL but the row stays. All work is narrow
(no shuffle): one projection stage per table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import (
    clean_cpf,
    clean_email,
    parse_minute_time,
    sentence_case,
    title_case,
)
from vitrine.functions import sql_fragments as q
from vitrine.schemas import ORDER_TIME_COLUMNS


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows with no NULL in any column (or in ``subset``); empty text counts as present."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def title_case_names(users: DataFrame) -> DataFrame:
    """user_id and the name in title case, one row per input row."""
    return users.select("user_id", title_case("name").alias("name_title"))


def sentence_case_text(products: DataFrame) -> DataFrame:
    """product_id and the description in sentence case, one row per input row."""
    return products.select("product_id", sentence_case("description").alias("description_sentence"))


def validate_emails(users: DataFrame) -> DataFrame:
    """user_id and the validated, normalised e-mail (NULL when invalid)."""
    return users.select("user_id", clean_email("email").alias("email_clean"))


def normalize_cpf(users: DataFrame) -> DataFrame:
    """user_id and the taxpayer number as 11 bare digits (NULL otherwise)."""
    return users.select("user_id", clean_cpf("cpf").alias("cpf_clean"))


def date_columns(df: DataFrame, marker: str = "date") -> list[str]:
    """Columns whose name contains ``marker``; the cleaning job parses these."""
    return [c for c in df.columns if marker in c]


def coerce_date_columns(df: DataFrame, marker: str = "date") -> DataFrame:
    """Parse every column whose name contains ``marker`` as a minute time.

    Values that are not exactly 'yyyy-MM-dd HH:mm' of a real time become
    NULL; rows are never dropped and other columns are untouched.
    """
    return df.withColumns({c: parse_minute_time(c) for c in date_columns(df, marker)})


def order_times(orders: DataFrame) -> DataFrame:
    """order_id, ingested_at and the five parsed payment and shipping times."""
    return coerce_date_columns(orders).select("order_id", "ingested_at", *ORDER_TIME_COLUMNS)


def clean_users(users: DataFrame) -> DataFrame:
    """Complete user rows with title-cased names, validated e-mails and CPFs."""
    return drop_incomplete(users).withColumns(
        {"name": title_case("name"), "email": clean_email("email"), "cpf": clean_cpf("cpf")}
    )


def clean_products(products: DataFrame) -> DataFrame:
    """Complete product rows with title-cased names and sentence-cased descriptions."""
    return drop_incomplete(products).withColumns(
        {"name": title_case("name"), "description": sentence_case("description")}
    )


def clean_orders(orders: DataFrame) -> DataFrame:
    """Complete order rows with payment and shipping times parsed.

    Dropping incomplete rows removes every order with a stage not yet
    reached; created_at stays text.
    """
    return coerce_date_columns(drop_incomplete(orders))


# Reference SQL (DuckDB) for the tests.

ORDER_COLUMNS_SQL = (
    "order_id, user_id, created_at, items, total, payment_status, payment_method, payment_date, "
    "shipping_status, shipping_status_date_awaiting_payment, shipping_status_date_preparing, "
    "shipping_status_date_sent, shipping_status_date_delivered, ingested_at"
)
_ORDER_NOT_NULL = " AND ".join(f"{c.strip()} IS NOT NULL" for c in ORDER_COLUMNS_SQL.split(","))
_TIME_COLS = ", ".join(f"{q.ts(c)} AS {c}" for c in ORDER_TIME_COLUMNS)

DROP_INCOMPLETE_ORDERS_SQL = f"SELECT * FROM order_raw WHERE {_ORDER_NOT_NULL}"

TITLE_CASE_NAMES_SQL = f"SELECT user_id, {q.title('name')} AS name_title FROM user_raw"

SENTENCE_CASE_TEXT_SQL = (
    f"SELECT product_id, {q.sentence('description')} AS description_sentence FROM product_raw"
)

VALIDATE_EMAILS_SQL = f"SELECT user_id, {q.email('email')} AS email_clean FROM user_raw"

NORMALIZE_CPF_SQL = f"SELECT user_id, {q.cpf('cpf')} AS cpf_clean FROM user_raw"

COERCE_DATE_COLUMNS_SQL = f"SELECT order_id, ingested_at, {_TIME_COLS} FROM order_raw"

CLEAN_USERS_SQL = (
    f"SELECT user_id, {q.title('name')} AS name, entry_date, entry_time, update_date, "
    f"{q.email('email')} AS email, {q.cpf('cpf')} AS cpf FROM user_raw "
    "WHERE user_id IS NOT NULL AND name IS NOT NULL AND entry_date IS NOT NULL "
    "AND entry_time IS NOT NULL AND update_date IS NOT NULL AND email IS NOT NULL AND cpf IS NOT NULL"
)

CLEAN_PRODUCTS_SQL = (
    f"SELECT product_id, {q.title('name')} AS name, price, stock, created_at, "
    f"{q.sentence('description')} AS description FROM product_raw "
    "WHERE product_id IS NOT NULL AND name IS NOT NULL AND price IS NOT NULL "
    "AND stock IS NOT NULL AND created_at IS NOT NULL AND description IS NOT NULL"
)

CLEAN_ORDERS_SQL = (
    "SELECT order_id, user_id, created_at, items, total, payment_status, payment_method, "
    f"{q.ts('payment_date')} AS payment_date, shipping_status, "
    + ", ".join(f"{q.ts(c)} AS {c}" for c in ORDER_TIME_COLUMNS[1:])
    + f", ingested_at FROM order_raw WHERE {_ORDER_NOT_NULL}"
)
