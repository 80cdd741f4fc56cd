"""Column expressions: text cleaning and strict date parsing."""

from vitrine.functions.text import (
    clean_cpf,
    clean_email,
    digits_only,
    norm_status,
    sentence_case,
    title_case,
    trim_space,
    word_case,
)
from vitrine.functions.times import month_start, parse_clock, parse_day, parse_minute_time

__all__ = [
    "clean_cpf",
    "clean_email",
    "digits_only",
    "month_start",
    "norm_status",
    "parse_clock",
    "parse_day",
    "parse_minute_time",
    "sentence_case",
    "title_case",
    "trim_space",
    "word_case",
]
