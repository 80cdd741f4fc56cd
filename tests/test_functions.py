"""Column rules on small hand-made values, odd ones included.

All names, addresses and taxpayer numbers here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from vitrine.functions import (
    clean_cpf,
    clean_email,
    parse_clock,
    parse_day,
    parse_minute_time,
    sentence_case,
    title_case,
    word_case,
)
from vitrine.operators.staging import price_tier


def apply(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_title_case(spark):
    got = apply(spark, ["HDMI-X cable", "joana d'arc", "4k tv", "ÉRICA joão", "  padded  name ", None, ""], title_case)
    assert got == ["Hdmi-X Cable", "Joana D'Arc", "4K Tv", "Érica João", "  Padded  Name ", None, ""]


def test_title_case_is_idempotent_and_case_blind(spark):
    values = ["usb-c charger", "USB-C CHARGER", "uSb-c cHaRgEr", "o'neil-smith 3rd"]
    once = apply(spark, values, title_case)
    twice = apply(spark, once, title_case)
    assert once == twice
    assert len(set(once[:3])) == 1


def test_word_case(spark):
    assert apply(spark, ["4k tv", "x10y", "d'arc", None], word_case) == ["4k Tv", "X10y", "D'Arc", None]


def test_sentence_case(spark):
    got = apply(spark, ["HDMI-X cable", " LEADING space", "", None, "é GRANDE"], sentence_case)
    assert got == ["Hdmi-x cable", " leading space", "", None, "É grande"]


@pytest.mark.parametrize(
    "raw,want",
    [
        ("Ab.C@Example.COM", "ab.c@example.com"),
        ("user.name+tag@shop.example.org\n", "user.name+tag@shop.example.org"),
        (" lead@example.com", None),
        ("trail@example.com ", None),
        ("no-at.example.com", None),
        ("word at example.com", None),
        ("joão@example.com", None),
        ("short@example.c", None),
        ("two@example.com\n\n", None),
        ("cr@example.com\r", None),
        (None, None),
    ],
)
def test_clean_email(spark, raw, want):
    assert apply(spark, [raw], clean_email) == [want]


@pytest.mark.parametrize(
    "raw,want",
    [
        ("001.002.003-04", "00100200304"),
        ("CPF: 123.456.789-01", "12345678901"),
        ("123 456 789 01", "12345678901"),
        ("1234567890", None),
        ("123456789012", None),
        ("١٢٣٤٥٦٧٨٩٠١", None),
        (None, None),
    ],
)
def test_clean_cpf(spark, raw, want):
    assert apply(spark, [raw], clean_cpf) == [want]


def test_parse_minute_time(spark):
    values = [
        "2024-02-29 23:59",
        "2024-02-30 01:01",
        "2023-02-29 10:00",
        "junk",
        "2024-05-03 10:15 ",
        "2024-05-03T10:15:00",
        "2024-05-03 24:00",
        "2024-5-03 10:15",
        "",
        None,
    ]
    got = apply(spark, values, parse_minute_time)
    assert got[0] == dt.datetime(2024, 2, 29, 23, 59)
    assert got[1:] == [None] * (len(values) - 1)


def test_parse_day_and_clock(spark):
    assert apply(spark, ["2024-02-29", "2023-02-29", "2024-02-29 ", None], parse_day) == [
        dt.date(2024, 2, 29),
        None,
        None,
        None,
    ]
    assert apply(spark, ["09:05", "24:00", "9:05", "23:60", None], parse_clock) == [
        "09:05:00",
        None,
        None,
        None,
        None,
    ]


def test_price_tier_boundaries(spark):
    prices = [decimal.Decimal(p) for p in ("49.99", "50.00", "199.99", "200.00")] + [None]
    got = apply(spark, prices, price_tier, "decimal(10,2)")
    assert got == ["Low", "Medium", "Medium", "High", "High"]
