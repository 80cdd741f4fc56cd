"""Parsing CSV files from the landing area into typed raw rows.

The landing area holds each file as lines (``file_name``, ``line_no``,
``line``). Lines are parsed with Spark string expressions, so a file's lines
are spread over all tasks and no Python runs per row:

* one trailing carriage return is dropped, and on line 1 a leading U+FEFF;
* line 1 is the header and blank lines are skipped;
* fields split at commas outside double quotes; quoted parts lose their
  quotes and '""' reads as '"'; empty, 'NA' and 'null' fields are NULL;
* a line is valid when its quotes are balanced, it has exactly the kind's
  field count and its typed fields convert. Invalid lines keep their file
  name and line number and get NULL fields.

The regular expressions use possessive quantifiers, so a long or broken line
is matched in linear time without backtracking.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.schemas import ORDER_CSV_FIELDS, PRODUCT_RAW, USER_RAW

# A field: quoted parts ("..." with "" inside) and runs of other characters.
FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]++)*+'
LINE_PATTERN = rf"^{FIELD}(?:,{FIELD})*+$"
FIELD_PATTERN = rf",({FIELD})"
QUOTED_PART = r'"([^"]*+(?:""[^"]*+)*+)"'
NULL_TOKENS = ("", "NA", "null")


@dataclass(frozen=True)
class CsvKind:
    """One kind of landed file: folder marker, columns and required columns."""

    marker: str
    schema: T.StructType
    required: tuple[str, ...] = ()


USERS = CsvKind("/user_raw/", USER_RAW, ("user_id",))
PRODUCTS = CsvKind("/produtos_raw/", PRODUCT_RAW, ("product_id",))
ORDERS = CsvKind("/pedidos_raw/", ORDER_CSV_FIELDS)
KINDS = {"user_raw": USERS, "produtos_raw": PRODUCTS, "pedidos_raw": ORDERS}


def clean_line(line: Column, line_no: Column) -> Column:
    """The line without one trailing CR and, on line 1, without a leading BOM."""
    no_cr = F.regexp_replace(line, r"\r\z", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, r"^\uFEFF", "")).otherwise(no_cr)


def split_fields(text: Column) -> Column:
    """Raw fields (quotes kept) of a CSV line, split at commas outside quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Field text with quoted parts unwrapped and '""' read as '"'; null tokens NULL."""
    text = F.replace(F.regexp_replace(field, QUOTED_PART, "$1"), F.lit('""'), F.lit('"'))
    return F.when(~text.isin(*NULL_TOKENS), text)


def _typed(value: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(converted value, conversion ok) for one field; NULL converts fine."""
    if isinstance(dtype, T.StringType):
        return value, F.lit(True)
    converted = value.try_cast(dtype)
    if isinstance(dtype, T.DecimalType):  # a value that would be rounded does not fit
        exact = value.try_cast(T.DecimalType(38, 18))
        converted = F.when(converted == exact, converted)
    return converted, value.isNull() | converted.isNotNull()


def parse_landed(lines: DataFrame, kind: CsvKind, keep_line: bool = False) -> DataFrame:
    """Typed rows of the landed files of ``kind``, one per non-blank data line.

    Columns: file_name, line_no, valid, then the kind's columns (NULL when the
    line is invalid). With ``keep_line`` the cleaned line text is kept as
    ``line`` for quarantine output.
    """
    text = clean_line(F.col("line"), F.col("line_no"))
    base = (
        lines.filter(F.col("file_name").contains(kind.marker))
        .select("file_name", "line_no", text.alias("line"))
        .filter((F.col("line_no") > 1) & (F.col("line") != ""))
        .withColumn("_raw", split_fields(F.col("line")))
    )
    n = len(kind.schema.fields)
    fields = [unquote(F.try_element_at(F.col("_raw"), F.lit(i + 1))) for i in range(n)]
    typed: list[Column] = []
    ok: Column = F.col("line").rlike(LINE_PATTERN) & (F.size("_raw") == n)
    for field, value in zip(kind.schema.fields, fields):
        converted, fine = _typed(value, field.dataType)
        typed.append(converted.alias(field.name))
        ok = ok & fine
        if field.name in kind.required:
            ok = ok & converted.isNotNull()
    staged = base.select("file_name", "line_no", "line", ok.alias("valid"), *typed)
    out_cols = [
        F.when(F.col("valid"), F.col(f.name)).cast(f.dataType).alias(f.name) for f in kind.schema.fields
    ]
    extra = ["line"] if keep_line else []
    return staged.select("file_name", "line_no", "valid", *out_cols, *extra)


# Reference SQL (DuckDB) for the tests. RE2 is linear-time, so the field
# pattern needs no possessive quantifiers there.

_FIELD_RE2 = r'(?:"[^"]*(?:""[^"]*)*"|[^,"]+)*'


def landed_sql(kind: CsvKind) -> str:
    n = len(kind.schema.fields)
    clean = (
        "CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{FEFF}', '') "
        "ELSE regexp_replace(line, '\\r$', '') END"
    )
    cols = []
    conds = [f"regexp_full_match(l, '{_FIELD_RE2}(?:,{_FIELD_RE2})*')", f"len(f) = {n}"]
    for i, fld in enumerate(kind.schema.fields):
        v = (
            f"(CASE WHEN replace(regexp_replace(f[{i + 1}], '\"((?:[^\"]|\"\")*)\"', '\\1', 'g'), '\"\"', '\"') "
            f"IN ('', 'NA', 'null') THEN NULL ELSE replace(regexp_replace(f[{i + 1}], '\"((?:[^\"]|\"\")*)\"', '\\1', 'g'), '\"\"', '\"') END)"
        )
        dtype = fld.dataType
        if isinstance(dtype, T.StringType):
            cols.append((fld.name, v))
        else:
            sql_type = {
                "bigint": "BIGINT",
                "int": "INTEGER",
            }.get(dtype.simpleString(), "DECIMAL(10,2)")
            cols.append((fld.name, f"TRY_CAST({v} AS {sql_type})"))
            conds.append(f"({v} IS NULL OR TRY_CAST({v} AS {sql_type}) IS NOT NULL)")
            if fld.name in kind.required:
                conds.append(f"TRY_CAST({v} AS {sql_type}) IS NOT NULL")
    valid = " AND ".join(conds)
    select_cols = ", ".join(f"CASE WHEN valid THEN {c} END AS {name}" for name, c in [(nm, nm) for nm, _ in cols])
    inner_cols = ", ".join(f"{expr} AS {name}" for name, expr in cols)
    return (
        f"SELECT file_name, line_no, valid, {select_cols} FROM ("
        f"SELECT file_name, line_no, coalesce({valid}, false) AS valid, {inner_cols} FROM ("
        f"SELECT file_name, line_no, l, regexp_extract_all(',' || l, ',({_FIELD_RE2})', 1) AS f FROM ("
        f"SELECT file_name, line_no, {clean} AS l FROM landed_line WHERE contains(file_name, '{kind.marker}')) "
        "WHERE line_no > 1 AND l <> ''))"
    )


INGEST_LANDED_USERS_SQL = landed_sql(USERS)
INGEST_LANDED_PRODUCTS_SQL = landed_sql(PRODUCTS)
INGEST_LANDED_ORDERS_SQL = landed_sql(ORDERS)
