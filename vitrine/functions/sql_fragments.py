"""DuckDB spellings of the column rules, used to write reference SQL.

Each function returns a SQL expression over a column name. The reference
queries built from these are run by the tests on DuckDB and compared with
the Spark operators, which are written independently with Spark functions.
"""

from __future__ import annotations


def ts(c: str) -> str:
    """Exact 'yyyy-MM-dd HH:mm' text as TIMESTAMP, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({c}, '%Y-%m-%d %H:%M') END)"
    )


def day(c: str) -> str:
    """Exact 'yyyy-MM-dd' text as DATE, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END)"
    )


def month(c: str) -> str:
    """First day of the month of an exact minute time, as DATE."""
    return f"CAST(date_trunc('month', {ts(c)}) AS DATE)"


def cased_runs(c: str, runs: str, starts: str) -> str:
    return (
        f"(CASE WHEN {c} IS NULL THEN NULL ELSE array_to_string(list_transform("
        f"regexp_extract_all({c}, '{runs}'), "
        f"lambda x: CASE WHEN regexp_matches(x, '{starts}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '') END)"
    )


def title(c: str) -> str:
    return cased_runs(c, r"(\p{L}+|\P{L}+)", r"^\p{L}")


def word(c: str) -> str:
    return cased_runs(c, r"([\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+)", r"^[\p{L}\p{Nd}]")


def sentence(c: str) -> str:
    return f"(upper({c}[1]) || lower({c}[2:]))"


def email(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{{2,}}\\n?') "
        f"THEN lower(rtrim({c}, chr(10))) END)"
    )


def digits(c: str) -> str:
    return f"regexp_replace({c}, '[^0-9]', '', 'g')"


def cpf(c: str) -> str:
    return f"(CASE WHEN length({digits(c)}) = 11 THEN {digits(c)} END)"


def status(c: str) -> str:
    return f"lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"


def latest_orders(source: str = "order_raw") -> str:
    """One row per order_id: its version with the greatest ingested_at."""
    return (
        f"(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY order_id ORDER BY ingested_at DESC) AS rn FROM {source}) WHERE rn = 1)"
    )


def avg6(c: str) -> str:
    """Exact mean of a DECIMAL(10,2) column, rounded half-up to 6 places."""
    s = f"sum(CAST(round({c} * 100) AS HUGEINT))"
    n = f"count({c})"
    return (
        f"CAST(CASE WHEN {n} = 0 THEN NULL ELSE CAST(sign({s}) * ((abs({s}) * 20000 + {n}) // (2 * {n})) "
        f"AS DECIMAL(38,0)) * 0.000001 END AS DECIMAL(14,6))"
    )
