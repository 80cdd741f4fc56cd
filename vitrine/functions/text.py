"""Text cleaning expressions: casing, e-mail and taxpayer-number rules.

All are built-in Spark column expressions, so they run inside whole-stage
code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.columns import as_col

# A maximal run of letters of any script, or of anything else.
LETTER_RUNS = r"(\p{L}+|\P{L}+)"
# A maximal run of letters and decimal digits, or of anything else.
ALNUM_RUNS = r"([\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+)"

# Valid address: local part, '@', domain, then a dot and two or more letters.
# (?d) makes '\n' the only line terminator, so '$' lets exactly one final
# newline through, as a Python 're.match' with '$' does.
EMAIL_PATTERN = r"(?d)^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"


def _capitalize_piece(piece: Column) -> Column:
    """First character upper-cased and the rest lower-cased, each to one character.

    A letter whose upper case is longer, such as sharp s, stays as it is, and
    capital sigma and dotted I have one lower case wherever they stand.
    """
    first = F.left(piece, F.lit(1))
    upper = F.when(F.length(F.upper(first)) == 1, F.upper(first)).otherwise(first)
    rest = F.substring(piece, F.lit(2), F.length(piece))
    return F.concat(upper, F.lower(F.translate(rest, "\u0130\u03a3", "i\u03c3")))


def _case_runs(c: Column, runs: str, starts_word: str) -> Column:
    pieces = F.regexp_extract_all(c, F.lit(runs), 1)
    fixed = F.transform(
        pieces, lambda p: F.when(p.rlike(starts_word), _capitalize_piece(p)).otherwise(p)
    )
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(fixed, ""))


def title_case(c: str | Column) -> Column:
    """Upper-case the first letter of each run of letters and lower the rest.

    'joana d'arc' -> 'Joana D'Arc', '4k tv' -> '4K Tv', 'HDMI-X cable' -> 'Hdmi-X Cable'.
    Other characters, white space included, are kept as they are.
    """
    return _case_runs(as_col(c), LETTER_RUNS, r"^\p{L}")


def word_case(c: str | Column) -> Column:
    """Capitalise each run of letters and digits: '4k tv' -> '4k Tv', 'x10y' -> 'X10y'."""
    return _case_runs(as_col(c), ALNUM_RUNS, r"^[\p{L}\p{Nd}]")


def sentence_case(c: str | Column) -> Column:
    """First character upper-cased, every other character lower-cased."""
    return _capitalize_piece(as_col(c))


def clean_email(c: str | Column) -> Column:
    """Lower-cased, stripped address when valid; NULL otherwise.

    The value is matched before it is stripped, so space-padded addresses are
    invalid; the only white space a valid value can hold is one final newline.
    """
    c = as_col(c)
    return F.when(c.rlike(EMAIL_PATTERN), F.lower(F.regexp_replace(c, r"\n$", "")))


def digits_only(c: str | Column) -> Column:
    """Every character other than an ASCII digit removed."""
    return F.regexp_replace(as_col(c), r"[^0-9]", "")


def clean_cpf(c: str | Column) -> Column:
    """The taxpayer number as 11 bare digits, or NULL for any other length."""
    d = digits_only(c)
    return F.when(F.length(d) == 11, d)


def trim_space(c: str | Column) -> Column:
    """Leading and trailing white space removed."""
    return F.regexp_replace(as_col(c), r"^\s+|\s+$", "")


def norm_status(c: str | Column) -> Column:
    """Status text compared loosely: white space trimmed, lower-cased."""
    return F.lower(trim_space(c))
