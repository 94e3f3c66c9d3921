"""Edge cases of the column rules, each checked against the expected value."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tidyload import schemas as S
from tidyload.functions import digits_only, normalize_category, parse_date, parse_money, strip_chars, trimmed_lower
from tidyload.operators.cleaning import fill_constant, impute_mean, rounded_mean


def one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


@pytest.mark.parametrize("text, expected", [
    ("05/03/2021", dt.date(2021, 3, 5)),
    ("5/3/2021", dt.date(2021, 3, 5)),
    ("05/03/2021 10:00", dt.date(2021, 3, 5)),
    (" 05/03/2021", dt.date(2021, 3, 5)),
    ("\t05/03/2021 ", dt.date(2021, 3, 5)),
    ("29/02/2020", dt.date(2020, 2, 29)),
    ("12/31/2021", None),
    ("01/13/2024", None),
    ("31/02/2021", None),
    ("00/01/2022", None),
    ("13/13/2021", None),
    ("2021-03-05", None),
    ("05.03.2021", None),
    ("05/03/21", None),
    ("05/03/20211", None),
    ("unknown", None),
    ("", None),
    (None, None),
])
def test_parse_date(spark, text, expected):
    got = one_col(spark, [text]).select(parse_date("v")).first()[0]
    assert got == expected


@pytest.mark.parametrize("text, expected", [
    ("£1,234.50", 1234.5),
    ("-£20.00", 20.0),
    ("(£15.00)", 15.0),
    ("1e3", 13.0),
    ("Rs. 500", 0.5),
    ("1.234,56", 1.23456),
    ("12,50", 1250.0),
    ("12.500", 12.5),
    (" £12.00 ", 12.0),
    ("1234.50 GBP", 1234.5),
    ("N/A", None),
    (".", None),
    ("1.2.3", None),
    ("", None),
    (None, None),
])
def test_parse_money(spark, text, expected):
    got = one_col(spark, [text]).select(parse_money("v")).first()[0]
    if expected is None:
        assert got is None
    else:
        assert got == pytest.approx(expected, rel=1e-6)


def test_parse_money_is_float32(spark):
    got = one_col(spark, ["£1234567.89"]).select(parse_money("v").alias("m"))
    assert got.schema["m"].dataType.typeName() == "float"
    assert got.first()[0] == 1234567.875


def test_parse_money_keep_sign(spark):
    rows = one_col(spark, ["-£20.00", "(£15.00)", "£3.50"]).select(parse_money("v", "double", keep_sign=True)).collect()
    assert [r[0] for r in rows] == [-20.0, -15.0, 3.5]


@pytest.mark.parametrize("raw, label", [
    ("y", "Yes"), ("YES", "Yes"), ("Yes", "Yes"), ("n", "No"), ("No", "No"), ("NO", "No"),
    (" Y", "Unknown"), ("N ", "Unknown"), ("true", "Unknown"), ("1", "Unknown"), ("", "Unknown"),
    ("maybe", "Unknown"), (None, "Unknown"),
])
def test_credit_card_labels(spark, raw, label):
    got = one_col(spark, [raw]).select(normalize_category("v", S.CREDIT_CARD_LABELS)).first()[0]
    assert got == label


@pytest.mark.parametrize("raw, label", [
    ("m", "Male"), ("MALE", "Male"), ("Male", "Male"), ("f", "Female"), ("female", "Female"),
    (" F", "Unknown"), ("Male ", "Unknown"), ("fem", "Unknown"), ("x", "Unknown"), ("U", "Unknown"), (None, "Unknown"),
])
def test_gender_labels(spark, raw, label):
    got = one_col(spark, [raw]).select(normalize_category("v", S.GENDER_LABELS)).first()[0]
    assert got == label


def test_strip_chars(spark):
    rows = one_col(spark, ["Self-Employed", "Full time", "Card - Payment", "Transfer\t", "", None]).select(
        strip_chars("v", "-").alias("a"), strip_chars("v", "- ").alias("b")
    ).collect()
    assert [r.a for r in rows] == ["SelfEmployed", "Full time", "Card  Payment", "Transfer\t", "", None]
    assert [r.b for r in rows] == ["SelfEmployed", "Fulltime", "CardPayment", "Transfer\t", "", None]


def test_email_and_phone_keys(spark):
    rows = one_col(spark, [" User@Example.com ", "   ", None, "07 123"]).select(
        trimmed_lower("v").alias("e"), digits_only("v").alias("p")
    ).collect()
    assert [r.e for r in rows] == ["user@example.com", None, None, "07 123"]
    assert [r.p for r in rows] == [None, None, None, "07123"]


# Java's \s: space, tab, line feed, vertical tab, form feed, carriage return.
JAVA_SPACE = "[ \t\n\x0b\f\r]"


def java_split(line: str) -> list[str]:
    """Brute-force model of the tokenizer: drop trailing white space, split on runs."""
    if line == "":
        return [""]
    if not re.search(r"[^ \t\n\x0b\f\r]", line):
        return []
    return re.split(f"{JAVA_SPACE}+", re.sub(f"{JAVA_SPACE}+$", "", line))


def test_rounded_mean_rounds_half_up(spark):
    cases = {(30, 31, None): 31, (-2, -3, None): -2, (1, 2): 2, (None,): None}
    for values, expected in cases.items():
        got = rounded_mean(one_col(spark, list(values), "int"), "v", "m").first()[0]
        assert got == expected


def test_impute_mean_changes_only_nulls(spark):
    df = spark.createDataFrame([(1, 30), (2, 31), (3, None), (4, None)], "id int, v int")
    got = {r.id: r.v for r in impute_mean(df, "v").collect()}
    assert got == {1: 30, 2: 31, 3: 31, 4: 31}
    empty = spark.createDataFrame([(1, None)], "id int, v int")
    assert impute_mean(empty, "v").first().v is None


def test_fill_constant_keeps_empty_text(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "Self-Employed")], "id int, s string")
    got = [r.s for r in fill_constant(df, "Unknown", ["s"]).orderBy("id").collect()]
    assert got == ["Unknown", "", "Self-Employed"]
