"""Star-schema construction: conformed dimensions, calendar, keys and the fact.

Design notes for scale:

* The calendar is generated with ``spark.range`` over the order date span,
  whose two ends come from one ``min``/``max`` aggregate. Spark decides by its
  size whether the date-key join broadcasts it.
* The fact's serial key is numbered without a single-partition window: the
  orders are range-partitioned and sorted on the numbering key, saved to the
  shared checkpoint folder, counted per partition (one tiny row per
  partition), and each row gets its partition's offset plus its position.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions import parse_clock, parse_day, parse_minute_time
from vitrine.functions import sql_fragments as q
from vitrine.operators import cleaning
from vitrine.operators.versions import latest_by, latest_orders
from vitrine.schemas import ORDER_TIME_COLUMNS
from vitrine.session import cut_lineage
from vitrine.sources import warehouse as wh

# Portuguese day names, Sunday first, and month names, January first.
PT_DAY_NAMES = (
    "Domingo",
    "Segunda-feira",
    "Terça-feira",
    "Quarta-feira",
    "Quinta-feira",
    "Sexta-feira",
    "Sábado",
)
PT_MONTH_NAMES = (
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)
# Fixed national holidays as MM-dd.
BR_HOLIDAYS = ("01-01", "04-21", "05-01", "09-07", "10-12", "11-02", "11-15", "12-25")

# The columns of the order-line fact.
ORDER_LINE_COLUMNS = (
    "pedido_id",
    "line_no",
    "user_id",
    "product_id",
    "tempo_id",
    "created_at",
    "items",
    "total",
    "payment_status",
    "payment_method",
    "payment_date",
    "shipping_status",
    *ORDER_TIME_COLUMNS[1:],
)


# Conformed dimensions.


def _first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    reason = F.lit(None).cast("string")
    for label, failed in reversed(checks):
        reason = F.when(failed, F.lit(label)).otherwise(reason)
    return reason


def conform_users_split(clean_users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cleaned users typed for the warehouse: (dimension rows, rejected rows).

    Dates must be real 'yyyy-MM-dd' and the sign-up time a real 'HH:mm';
    rows missing a name, e-mail, CPF, entry date or time, or with a bad
    update date, are rejected with a reason. Of the rest, each user keeps
    the version with the latest update date.
    """
    typed = clean_users.select(
        "user_id",
        "name",
        parse_day("entry_date").alias("entry_date"),
        parse_clock("entry_time").alias("entry_time"),
        parse_day("update_date").alias("update_date"),
        "email",
        "cpf",
        F.col("update_date").alias("_raw_update"),
        F.col("entry_date").alias("_raw_entry"),
        F.col("entry_time").alias("_raw_time"),
    )
    reason = _first_failure(
        [
            ("missing user_id", F.col("user_id").isNull()),
            ("missing name", F.col("name").isNull()),
            ("invalid email", F.col("email").isNull()),
            ("invalid cpf", F.col("cpf").isNull()),
            ("invalid entry_date", F.col("entry_date").isNull()),
            ("invalid entry_time", F.col("entry_time").isNull()),
            ("invalid update_date", F.col("_raw_update").isNotNull() & F.col("update_date").isNull()),
        ]
    )
    checked = typed.withColumn("reason", reason)
    rejected = checked.filter(F.col("reason").isNotNull()).select(
        "user_id",
        "name",
        F.col("_raw_entry").alias("entry_date"),
        F.col("_raw_time").alias("entry_time"),
        F.col("_raw_update").alias("update_date"),
        "email",
        "cpf",
        "reason",
    )
    kept = checked.filter(F.col("reason").isNull()).select(
        "user_id", "name", "entry_date", "entry_time", "update_date", "email", "cpf"
    )
    order = [F.col("update_date").desc_nulls_last()] + [
        F.col(c).desc_nulls_last() for c in ("email", "cpf", "name", "entry_date", "entry_time")
    ]
    return latest_by(kept, ["user_id"], order), rejected


def conform_users(clean_users: DataFrame) -> DataFrame:
    """The warehouse user dimension: one typed row per user."""
    return conform_users_split(clean_users)[0]


def conform_products_split(clean_products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cleaned products typed for the warehouse: (dimension rows, rejected rows).

    created_at must be a real 'yyyy-MM-dd'; each product keeps its row with
    the latest listing date, then the greatest name, description, price, stock.
    """
    typed = clean_products.withColumn("_created", parse_day("created_at"))
    rejected = typed.filter(F.col("_created").isNull()).select(
        *clean_products.columns, F.lit("invalid created_at").alias("reason")
    )
    kept = typed.filter(F.col("_created").isNotNull()).select(
        "product_id",
        "name",
        "price",
        "stock",
        F.col("_created").alias("created_at"),
        "description",
    )
    order = [F.col(c).desc_nulls_last() for c in ("created_at", "name", "description", "price", "stock")]
    return latest_by(kept, ["product_id"], order), rejected


def conform_products(clean_products: DataFrame) -> DataFrame:
    """The warehouse product dimension: one typed row per product."""
    return conform_products_split(clean_products)[0]


# Calendar.


def order_day_span(clean_orders: DataFrame) -> tuple[int | None, int | None]:
    """Earliest and latest valid order date as days since 1970 (one aggregate row)."""
    day = F.unix_date(F.to_date(parse_minute_time("created_at")))
    row = clean_orders.agg(F.min(day).alias("lo"), F.max(day).alias("hi")).first()
    return row["lo"], row["hi"]


def calendar_range(
    spark: SparkSession,
    start: dt.date | str | None,
    end: dt.date | str | None,
    names: str = "en",
    holidays: Iterable[str] = (),
) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive; none if reversed.

    ``names`` picks English ('en') or Portuguese ('pt') day and month names.
    ``holidays`` lists 'MM-dd' days flagged in ``eh_feriado``. ``tempo_id``
    numbers the days from 1.
    """
    if start is None or end is None:
        return _calendar_days(spark, 0, 0, names, holidays)
    first, last = ((dt.date.fromisoformat(str(d)) - dt.date(1970, 1, 1)).days for d in (start, end))
    return _calendar_days(spark, first, last - first + 1, names, holidays)


def _calendar_days(spark: SparkSession, first: int, n: int, names: str = "en", holidays: Iterable[str] = ()) -> DataFrame:
    """``n`` calendar days from day number ``first``; numbers also reach past the year 9999."""
    n = max(n, 0)
    parts = max(1, min(64, n // 50_000 + 1))
    days = spark.range(0, n, 1, parts).select(
        (F.col("id") + 1).alias("tempo_id"), F.date_from_unix_date((F.col("id") + first).cast("int")).alias("data")
    )
    d = F.col("data")
    if names == "pt":
        day_name = F.element_at(F.array(*map(F.lit, PT_DAY_NAMES)), F.dayofweek(d))
        month_name = F.element_at(F.array(*map(F.lit, PT_MONTH_NAMES)), F.month(d))
    else:
        day_name = F.date_format(d, "EEEE")
        month_name = F.date_format(d, "MMMM")
    hol = list(holidays)
    is_holiday = F.date_format(d, "MM-dd").isin(hol) if hol else F.lit(False)
    return days.select(
        "tempo_id",
        "data",
        day_name.alias("dia_da_semana"),
        F.dayofweek(d).isin(1, 7).alias("eh_final_de_semana"),
        is_holiday.alias("eh_feriado"),
        month_name.alias("nome_mes"),
        F.quarter(d).alias("trimestre"),
        F.when(F.month(d) <= 6, 1).otherwise(2).alias("semestre"),
        F.year(d).alias("ano"),
    )


def calendar_from_orders(clean_orders: DataFrame, margin_days: int = 30) -> DataFrame:
    """English calendar from ``margin_days`` before the first order to after the last."""
    lo, hi = order_day_span(clean_orders)
    if lo is None:
        return _calendar_days(clean_orders.sparkSession, 0, 0)
    return _calendar_days(clean_orders.sparkSession, lo - margin_days, hi - lo + 1 + 2 * margin_days)


def load_calendar(spark: SparkSession, clean_orders: DataFrame, path: str) -> DataFrame:
    """The calendar table at ``path``: written from the orders only when absent.

    An already populated calendar is left unchanged, since its ids key the
    fact; rebuild the calendar and the fact together to extend it.
    """
    if not wh.exists(spark, f"{path}/_SUCCESS") or spark.read.parquet(path).isEmpty():
        calendar_from_orders(clean_orders).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def calendar_holidays(spark: SparkSession, year: int) -> DataFrame:
    """Portuguese calendar of one year with the fixed national holidays."""
    return calendar_range(spark, dt.date(year, 1, 1), dt.date(year, 12, 31), "pt", BR_HOLIDAYS)


def attach_date_key(clean_orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``tempo_id``: the calendar key of the order's creation date, else NULL."""
    keys = calendar.select(F.col("data").alias("_day"), "tempo_id")
    with_day = clean_orders.withColumn("_day", F.to_date(parse_minute_time("created_at")))
    return with_day.join(keys, "_day", "left").drop("_day")


def date_key_lookup(clean_orders: DataFrame, margin_days: int = 30) -> DataFrame:
    """order_id, ingested_at and tempo_id for every cleaned order row."""
    calendar = calendar_from_orders(clean_orders, margin_days)
    return attach_date_key(clean_orders, calendar).select("order_id", "ingested_at", "tempo_id")


# Serial key.

SERIAL_ORDER = ("created_at", "user_id", "order_id", "ingested_at")


def number_rows(df: DataFrame, order: Sequence[str], name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1..N in ascending ``order`` (NULLs first), distributed.

    Exact ties are split by the row's position in the input scan so the
    range partitioner can spread them; they get consecutive numbers.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("_tie", F.monotonically_increasing_id())
    sort_cols = [F.col(c).asc_nulls_first() for c in order] + [F.col("_tie")]
    ranged = cut_lineage(keyed.repartitionByRange(n_parts, *sort_cols).sortWithinPartitions(*sort_cols))
    located = ranged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id()
    )
    sizes = located.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    offsets = sizes.select(
        "_part",
        "_first",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias(
            "_before"
        ),
    ).fillna(0, subset=["_before"])
    # One row per partition: a proven small side.
    numbered = located.join(F.broadcast(offsets), "_part")
    serial = F.col("_before") + (F.col("_pos") - F.col("_first")) + 1
    return numbered.withColumn(name, serial.cast("bigint")).drop("_tie", "_part", "_pos", "_first", "_before")


def order_surrogate_key(clean_orders: DataFrame) -> DataFrame:
    """pedido_id 1..N over cleaned orders by created_at text, user_id, order_id, ingested_at."""
    return number_rows(clean_orders.select(*SERIAL_ORDER), SERIAL_ORDER, "pedido_id").select(
        "pedido_id", "order_id", "ingested_at"
    )


def build_order_fact(clean_orders: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """The order fact in its loaded form.

    Serial ``pedido_id``, ``tempo_id`` from the calendar, ``product_id`` NULL,
    created_at parsed; the other columns pass unchanged. Without a calendar,
    the one spanning the orders (30-day margin) is generated.
    """
    if calendar is None:
        calendar = calendar_from_orders(clean_orders)
    keyed = attach_date_key(number_rows(clean_orders, SERIAL_ORDER, "pedido_id"), calendar)
    return keyed.select(
        "pedido_id",
        "user_id",
        F.lit(None).cast("bigint").alias("product_id"),
        "tempo_id",
        parse_minute_time("created_at").alias("created_at"),
        "items",
        "total",
        "payment_status",
        "payment_method",
        "payment_date",
        "shipping_status",
        "shipping_status_date_awaiting_payment",
        "shipping_status_date_preparing",
        "shipping_status_date_sent",
        "shipping_status_date_delivered",
    )


def order_lines(orders: DataFrame, items: DataFrame, users: DataFrame, products: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every order line in the fact's designed form, with ``reason`` where the fact can't take it.

    ``orders`` and ``items`` are the raw exports; an order counts at its
    latest version. ``line_no`` numbers all of an order's lines by product and
    quantity (NULL first). Status and method texts stay as they are, times
    become dates, and the total is the quantity at the product's price.
    """
    numbered = Window.partitionBy("order_id").orderBy(F.asc_nulls_first("product_id"), F.asc_nulls_first("quantity"))
    lines = items.withColumn("line_no", F.row_number().over(numbered))
    current = latest_orders(orders)
    dates = [F.to_date(parse_minute_time(c)).alias(c) for c in ("created_at", *ORDER_TIME_COLUMNS)]
    current = current.select("order_id", "user_id", *dates, "payment_status", "payment_method", "shipping_status", F.lit(True).alias("_ordered"))
    joined = (
        lines.join(current, "order_id", "left")
        .join(users.select("user_id", F.lit(True).alias("_known")), "user_id", "left")
        .join(products.select("product_id", "price", F.lit(True).alias("_sold")), "product_id", "left")
        .join(calendar.select(F.col("data").alias("created_at"), "tempo_id"), "created_at", "left")
    )
    reason = _first_failure(
        [
            ("unknown order", F.col("_ordered").isNull()),
            ("unknown user", F.col("_known").isNull()),
            ("unknown product", F.col("_sold").isNull()),
            ("no creation date", F.col("tempo_id").isNull()),
            ("no quantity", F.col("quantity").isNull()),
            *((f"no {c}", F.col(c).isNull()) for c in ("payment_status", "payment_method", "shipping_status")),
        ]
    )
    total = (F.col("quantity") * F.col("price")).cast("decimal(20,2)")
    named = joined.withColumns({"pedido_id": F.col("order_id"), "items": F.col("quantity"), "total": total, "reason": reason})
    return named.select(*ORDER_LINE_COLUMNS, "reason")


def load_audit_counts(users: DataFrame, products: DataFrame, calendar: DataFrame, fact: DataFrame) -> DataFrame:
    """Four labelled row counts, one per warehouse table, in load order."""
    labelled = [
        ("Usuários inseridos: ", users),
        ("Produtos inseridos: ", products),
        ("Registros de tempo inseridos: ", calendar),
        ("Pedidos inseridos: ", fact),
    ]
    rows = [
        df.agg(F.concat(F.lit(label), F.count(F.lit(1)).cast("string")).alias("resultado"))
        for label, df in labelled
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


# Reference SQL (DuckDB) for the tests.

_CLEAN = f"({cleaning.CLEAN_ORDERS_SQL})"

CONFORM_USERS_SQL = (
    "WITH t AS (SELECT user_id, name, "
    f"{q.day('entry_date')} AS entry_date, "
    "CASE WHEN regexp_full_match(entry_time, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN entry_time || ':00' END AS entry_time, "
    f"{q.day('update_date')} AS update_date, update_date AS raw_update, email, cpf "
    f"FROM ({cleaning.CLEAN_USERS_SQL})), "
    "k AS (SELECT * EXCLUDE (raw_update) FROM t WHERE name IS NOT NULL AND email IS NOT NULL AND cpf IS NOT NULL "
    "AND entry_date IS NOT NULL AND entry_time IS NOT NULL AND NOT (raw_update IS NOT NULL AND update_date IS NULL)) "
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY update_date DESC NULLS LAST, "
    "email DESC NULLS LAST, cpf DESC NULLS LAST, name DESC NULLS LAST, entry_date DESC NULLS LAST, "
    "entry_time DESC NULLS LAST) AS rn FROM k) WHERE rn = 1"
)

CONFORM_PRODUCTS_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY "
    "created_at DESC NULLS LAST, name DESC NULLS LAST, description DESC NULLS LAST, price DESC NULLS LAST, "
    "stock DESC NULLS LAST) AS rn FROM (SELECT product_id, name, price, stock, "
    f"{q.day('created_at')} AS created_at, description FROM ({cleaning.CLEAN_PRODUCTS_SQL})) "
    "WHERE created_at IS NOT NULL) WHERE rn = 1"
)

_SPAN = (
    f"(SELECT min(CAST({q.ts('created_at')} AS DATE)) - 30 AS lo, "
    f"max(CAST({q.ts('created_at')} AS DATE)) + 30 AS hi FROM {_CLEAN})"
)

CALENDAR_FROM_ORDERS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY d) AS BIGINT) AS tempo_id, d AS data, "
    "dayname(d) AS dia_da_semana, dayofweek(d) IN (0, 6) AS eh_final_de_semana, false AS eh_feriado, "
    "monthname(d) AS nome_mes, CAST(quarter(d) AS INTEGER) AS trimestre, "
    "CASE WHEN month(d) <= 6 THEN 1 ELSE 2 END AS semestre, CAST(year(d) AS INTEGER) AS ano "
    f"FROM (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM {_SPAN} "
    "WHERE lo IS NOT NULL)"
)

DATE_KEY_LOOKUP_SQL = (
    "SELECT o.order_id, o.ingested_at, c.tempo_id "
    f"FROM {_CLEAN} o LEFT JOIN ({CALENDAR_FROM_ORDERS_SQL}) c ON CAST({q.ts('o.created_at')} AS DATE) = c.data"
)

ORDER_LINE_FACT_SQL = (
    "SELECT i.order_id AS pedido_id, i.line_no, o.user_id, i.product_id, c.tempo_id, "
    f"CAST({q.ts('o.created_at')} AS DATE) AS created_at, i.quantity AS items, "
    "CAST(i.quantity * p.price AS DECIMAL(20,2)) AS total, o.payment_status, o.payment_method, "
    f"CAST({q.ts('o.payment_date')} AS DATE) AS payment_date, o.shipping_status, "
    + ", ".join(f"CAST({q.ts('o.' + c)} AS DATE) AS {c}" for c in ORDER_TIME_COLUMNS[1:])
    + " FROM (SELECT *, CAST(row_number() OVER (PARTITION BY order_id ORDER BY product_id NULLS FIRST, quantity NULLS FIRST) "
    f"AS INTEGER) AS line_no FROM order_item_raw) i JOIN {q.latest_orders()} o USING (order_id) "
    f"JOIN ({CONFORM_USERS_SQL}) u ON o.user_id = u.user_id JOIN ({CONFORM_PRODUCTS_SQL}) p ON i.product_id = p.product_id "
    f"JOIN ({CALENDAR_FROM_ORDERS_SQL}) c ON CAST({q.ts('o.created_at')} AS DATE) = c.data "
    "WHERE i.quantity IS NOT NULL AND o.payment_status IS NOT NULL AND o.payment_method IS NOT NULL AND o.shipping_status IS NOT NULL"
)

ORDER_SURROGATE_KEY_SQL = (
    "SELECT row_number() OVER (ORDER BY created_at NULLS FIRST, user_id NULLS FIRST, order_id NULLS FIRST, "
    f"ingested_at NULLS FIRST) AS pedido_id, order_id, ingested_at FROM {_CLEAN}"
)

BUILD_ORDER_FACT_SQL = (
    "SELECT row_number() OVER (ORDER BY o.created_at NULLS FIRST, o.user_id NULLS FIRST, o.order_id NULLS FIRST, "
    "o.ingested_at NULLS FIRST) AS pedido_id, o.user_id, CAST(NULL AS BIGINT) AS product_id, c.tempo_id, "
    f"{q.ts('o.created_at')} AS created_at, o.items, o.total, o.payment_status, o.payment_method, o.payment_date, "
    "o.shipping_status, o.shipping_status_date_awaiting_payment, o.shipping_status_date_preparing, "
    "o.shipping_status_date_sent, o.shipping_status_date_delivered "
    f"FROM {_CLEAN} o LEFT JOIN ({CALENDAR_FROM_ORDERS_SQL}) c ON CAST({q.ts('o.created_at')} AS DATE) = c.data"
)

_FACT = f"({BUILD_ORDER_FACT_SQL})"

LOAD_AUDIT_COUNTS_SQL = (
    f"SELECT 'Usuários inseridos: ' || (SELECT count(*) FROM ({CONFORM_USERS_SQL})) AS resultado "
    f"UNION ALL SELECT 'Produtos inseridos: ' || (SELECT count(*) FROM ({CONFORM_PRODUCTS_SQL})) "
    f"UNION ALL SELECT 'Registros de tempo inseridos: ' || (SELECT count(*) FROM ({CALENDAR_FROM_ORDERS_SQL})) "
    f"UNION ALL SELECT 'Pedidos inseridos: ' || (SELECT count(*) FROM {_FACT})"
)

TOP_USERS_BY_ORDERS_SQL = (
    f"SELECT u.name, count(*) AS total_pedidos FROM ({CONFORM_USERS_SQL}) u JOIN {_FACT} f "
    "ON u.user_id = f.user_id GROUP BY u.name ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 5"
)

UNITS_BY_PRODUCT_SQL = (
    f"SELECT p.name, CAST(sum(i.quantity) AS BIGINT) AS quantidade_total FROM ({CONFORM_PRODUCTS_SQL}) p "
    "JOIN order_item_raw i ON p.product_id = i.product_id GROUP BY p.name ORDER BY 2 DESC NULLS LAST, 1 NULLS FIRST"
)

SALES_BY_CALENDAR_SQL = (
    "SELECT nome_mes, ano, total_pedidos, receita_total FROM (SELECT c.data, c.nome_mes, c.ano, "
    "count(*) AS total_pedidos, CAST(sum(f.total) AS DECIMAL(20,2)) AS receita_total "
    f"FROM ({CALENDAR_FROM_ORDERS_SQL}) c JOIN {_FACT} f ON c.tempo_id = f.tempo_id "
    "GROUP BY c.data, c.nome_mes, c.ano) ORDER BY data"
)

FACT_ORDERS_BY_STATUS_SQL = (
    f"SELECT shipping_status, count(*) AS total FROM {_FACT} GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST"
)

FACT_REVENUE_BY_PAYMENT_SQL = (
    f"SELECT payment_method, CAST(sum(total) AS DECIMAL(20,2)) AS receita_total FROM {_FACT} "
    "GROUP BY 1 ORDER BY 2 DESC NULLS FIRST, 1 NULLS FIRST"
)
