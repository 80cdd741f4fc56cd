"""Declared schemas of the shop's raw exports and warehouse tables.

Every read in this package uses one of these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

USER_RAW = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("entry_date", T.StringType()),
        T.StructField("entry_time", T.StringType()),
        T.StructField("update_date", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("cpf", T.StringType()),
    ]
)

PRODUCT_RAW = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("price", MONEY),
        T.StructField("stock", T.IntegerType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

# The five columns holding payment and shipping-stage times.
ORDER_TIME_COLUMNS = (
    "payment_date",
    "shipping_status_date_awaiting_payment",
    "shipping_status_date_preparing",
    "shipping_status_date_sent",
    "shipping_status_date_delivered",
)

ORDER_CSV_FIELDS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("items", T.StringType()),
        T.StructField("total", MONEY),
        T.StructField("payment_status", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("payment_date", T.StringType()),
        T.StructField("shipping_status", T.StringType()),
        T.StructField("shipping_status_date_awaiting_payment", T.StringType()),
        T.StructField("shipping_status_date_preparing", T.StringType()),
        T.StructField("shipping_status_date_sent", T.StringType()),
        T.StructField("shipping_status_date_delivered", T.StringType()),
    ]
)

ORDER_RAW = T.StructType(
    [T.StructField("order_id", T.LongType())]
    + list(ORDER_CSV_FIELDS.fields)
    + [T.StructField("ingested_at", T.TimestampNTZType())]
)

ORDER_ITEM_RAW = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
    ]
)

LANDED_LINE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

RAW_SCHEMAS = {
    "user_raw": USER_RAW,
    "user_next_raw": USER_RAW,
    "product_raw": PRODUCT_RAW,
    "order_raw": ORDER_RAW,
    "order_item_raw": ORDER_ITEM_RAW,
    "landed_line": LANDED_LINE,
}

# Warehouse dimension and fact tables (star schema).
DIM_USUARIOS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("entry_date", T.DateType()),
        T.StructField("entry_time", T.StringType()),
        T.StructField("update_date", T.DateType()),
        T.StructField("email", T.StringType()),
        T.StructField("cpf", T.StringType()),
    ]
)

DIM_PRODUTOS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("price", MONEY),
        T.StructField("stock", T.IntegerType()),
        T.StructField("created_at", T.DateType()),
        T.StructField("description", T.StringType()),
    ]
)

DIM_TEMPO = T.StructType(
    [
        T.StructField("tempo_id", T.LongType()),
        T.StructField("data", T.DateType()),
        T.StructField("dia_da_semana", T.StringType()),
        T.StructField("eh_final_de_semana", T.BooleanType()),
        T.StructField("eh_feriado", T.BooleanType()),
        T.StructField("nome_mes", T.StringType()),
        T.StructField("trimestre", T.IntegerType()),
        T.StructField("semestre", T.IntegerType()),
        T.StructField("ano", T.IntegerType()),
    ]
)

FATO_PEDIDOS = T.StructType(
    [
        T.StructField("pedido_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("tempo_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("items", T.StringType()),
        T.StructField("total", MONEY),
        T.StructField("payment_status", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("payment_date", T.TimestampNTZType()),
        T.StructField("shipping_status", T.StringType()),
    ]
    + [T.StructField(c, T.TimestampNTZType()) for c in ORDER_TIME_COLUMNS[1:]]
)

# Declared text lengths of the warehouse columns, in characters.
TEXT_BOUNDS = {
    "user_raw": {"name": 100, "email": 100, "cpf": 14},
    "product_raw": {"name": 100},
    "order_raw": {"payment_status": 50, "payment_method": 50, "shipping_status": 50},
}
