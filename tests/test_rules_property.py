"""The text rules against a direct Python statement of them, on generated odd strings."""

import datetime
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seasonvar.functions import to_calendar_date, to_int_truncated, to_plain_double

WS = " \t\n\r\f\v"
PLAIN = re.compile(r"[ \t\n\r\f\v]*[+-]?(\d+\.?\d*|\.\d+)[ \t\n\r\f\v]*")
DATE = re.compile(r"[ \t\n\r\f\v]*(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*|[ \t\n\r\f\v]*)", re.S)

NUMBER_TOKENS = ["0", "7", "12", "285", "2147483647", "3000000000", ".", "+", "-", " ", "\t",
                 "e", "E", ",", "A", "95", "NaN", "\n"]
DATE_TOKENS = ["2015", "1", "12", "31", "02", "30", "9", "-", "T", " ", "\t", ":", "+",
               ".", "Z", "/", "1e2", ","]


def int_rule(t):
    if t is None or not PLAIN.fullmatch(t):
        return None
    s = t.strip(WS)
    sign = -1 if s.startswith("-") else 1
    whole = s.lstrip("+-").split(".")[0]
    v = sign * int(whole or "0")
    return v if -(2**31) <= v <= 2**31 - 1 else None


def double_rule(t):
    if t is None or not PLAIN.fullmatch(t):
        return None
    return float(t.strip(WS))


def date_rule(t):
    m = DATE.fullmatch(t) if t is not None else None
    if not m:
        return None
    try:
        return datetime.date(int(m[1]), int(m[2] or 1), int(m[3] or 1)).isoformat()
    except ValueError:
        return None


def texts(tokens):
    return st.lists(st.lists(st.sampled_from(tokens), max_size=7).map("".join), min_size=50, max_size=300)


@settings(max_examples=15, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=texts(NUMBER_TOKENS))
def test_numeric_rules_match_their_statement(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "raw string")
    rows = df.select(
        "raw", to_int_truncated("raw").alias("i"), to_plain_double("raw").alias("d")
    ).collect()
    for r in rows:
        assert r.i == int_rule(r.raw), r.raw
        assert r.d == double_rule(r.raw), r.raw


@settings(max_examples=15, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=texts(DATE_TOKENS))
def test_date_rule_matches_its_statement(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "raw string")
    rows = df.select("raw", to_calendar_date("raw").cast("string").alias("d")).collect()
    for r in rows:
        assert r.d == date_rule(r.raw), r.raw
