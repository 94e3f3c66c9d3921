"""Random inputs through the column rules, compared with plain-Python models of the rules.

Each example is a list of strings evaluated in one Spark job.
"""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidyload import schemas as S
from tidyload.functions import normalize_category, parse_date, parse_money

DATE_MODEL = re.compile(r"^[ \t]*([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?:[^0-9]|$)")
JAVA_SPACE = "[ \t\n\x0b\f\r]"

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def model_date(text):
    if text is None:
        return None
    m = DATE_MODEL.match(text)
    if not m:
        return None
    d, mo, y = (int(g) for g in m.groups())
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


def model_money(text):
    if text is None:
        return None
    kept = re.sub(r"[^0-9.]", "", text)
    try:
        return float(kept)
    except ValueError:
        return None


def model_tokens(line):
    if line == "":
        return [""]
    if not re.search(r"[^ \t\n\x0b\f\r]", line):
        return []
    return re.split(f"{JAVA_SPACE}+", re.sub(f"{JAVA_SPACE}+$", "", line))


def run(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[1] for r in df.select("i", expr).orderBy("i").collect()]


day = st.integers(0, 39).map(str)
dates = st.one_of(
    st.builds(lambda p, d, m, y, s: f"{p}{d}/{m}/{y}{s}",
              st.sampled_from(["", " ", "\t", "  "]), day, st.integers(0, 14).map(str),
              st.integers(1000, 2999).map(str), st.sampled_from(["", " ", " 10:30", "x", "0", "5", "/1"])),
    st.builds(lambda d, m, y: f"{d:02d}/{m:02d}/{y}", st.integers(0, 32), st.integers(0, 13), st.integers(0, 99)),
    st.text(alphabet="0123456789/ -.:\tTa", max_size=14),
    st.none(),
)


@SETTINGS
@given(values=st.lists(dates, min_size=1, max_size=120))
def test_parse_date_matches_model(spark, values):
    assert run(spark, values, parse_date("v")) == [model_date(v) for v in values]


amounts = st.one_of(
    st.text(alphabet="0123456789.,£$-() GBPRs", max_size=12),
    st.builds(lambda a, b: f"£{a}.{b:02d}", st.integers(0, 10**7), st.integers(0, 99)),
    st.none(),
)


@SETTINGS
@given(values=st.lists(amounts, min_size=1, max_size=120))
def test_parse_money_matches_model(spark, values):
    got = run(spark, values, parse_money("v"))
    for v, g in zip(values, got):
        want = model_money(v)
        if want is None or g is None:
            assert g is None and want is None, (v, g, want)
        else:
            assert math.isclose(g, want, rel_tol=1e-6), (v, g, want)


lines = st.text(alphabet="ab ,.\t\n\x0b\f\r\xa0İΣ日", max_size=20)


flags = st.one_of(st.sampled_from(["y", "Y", "yes", "YES", "n", "No", " Y", "N ", "", "true", "1"]),
                  st.text(alphabet="yesnoYESNO ", max_size=4), st.none())


@SETTINGS
@given(values=st.lists(flags, min_size=1, max_size=120))
def test_category_label_never_null(spark, values):
    got = run(spark, values, normalize_category("v", S.CREDIT_CARD_LABELS))
    for v, g in zip(values, got):
        up = None if v is None else v.upper()
        assert g == ("Yes" if up in ("Y", "YES") else "No" if up in ("N", "NO") else "Unknown")
