import datetime

import pytest
from plan_text import plan_text, runs_python
from pyspark.sql import functions as F

from seasonvar.functions import (
    ColumnNameCollisionError,
    safe_name,
    safe_names,
    sanitize_columns,
    to_calendar_date,
    to_int_truncated,
    to_plain_double,
)

INT_CASES = [
    ("285.95", 285),
    ("-3.7", -3),
    (".5", 0),
    ("-.5", 0),
    ("7.", 7),
    (" 12 ", 12),
    ("\t12\t", 12),
    ("\t-.5 ", 0),
    (" +.75\n", 0),
    ("12.\t", 12),
    ("01001", 1001),
    ("+5", 5),
    ("2147483647.9", 2147483647),
    ("-2147483648.5", -2147483648),
    ("2A004", None),
    ("1e2", None),
    ("12,5", None),
    ("", None),
    ("NaN", None),
    ("3000000000", None),
    ("-2147483649", None),
    ("1.2.3", None),
    (".", None),
    ("+", None),
    ("12 345", None),
    ("1.234e+03", None),
    ("NA", None),
    ("mq", None),
    (None, None),
]

DATE_CASES = [
    ("2015-03-31T23:00:00-04:00", datetime.date(2015, 3, 31)),
    ("2015-01-01T01:00:00+02:00", datetime.date(2015, 1, 1)),
    ("2015-3-7", datetime.date(2015, 3, 7)),
    ("2015-03-07 10:00", datetime.date(2015, 3, 7)),
    ("2015-03-07T 10:00:00+01:00", datetime.date(2015, 3, 7)),
    ("2015-03-07T03:00:00+01:00Z", datetime.date(2015, 3, 7)),
    (" 2015-03-07 ", datetime.date(2015, 3, 7)),
    ("\t2015-03-07\t", datetime.date(2015, 3, 7)),
    ("2015-03-07\t10:00", None),
    ("2015-03", datetime.date(2015, 3, 1)),
    ("2015", datetime.date(2015, 1, 1)),
    ("2015-03T10:00", datetime.date(2015, 3, 1)),
    ("31/03/2015", None),
    ("31/03/2015 10:00", None),
    ("2015-02-30", None),
    ("2015-02-30T03:00:00+01:00", None),
    ("2015-03-07Z", None),
    ("+2015-03-07", None),
    ("12015-03-07", None),
    ("", None),
    (None, None),
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi_spark(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_integer_rule(ansi_spark):
    df = ansi_spark.createDataFrame([(r,) for r, _ in INT_CASES], "raw string")
    got = dict(df.select("raw", to_int_truncated("raw").alias("v")).collect())
    assert got == dict(INT_CASES)


def test_decimal_rule(ansi_spark):
    cases = [("285.95", 285.95), ("\t1.5\t", 1.5), ("-3.7", -3.7), (".5", 0.5), ("7.", 7.0), (" 12 ", 12.0),
             ("3000000000", 3e9), ("1e2", None), ("281,15", None), ("mq", None), ("", None),
             ("NaN", None), (None, None)]
    df = ansi_spark.createDataFrame([(r,) for r, _ in cases], "raw string")
    got = dict(df.select("raw", to_plain_double("raw").alias("v")).collect())
    assert got == dict(cases)


def test_date_rule(ansi_spark):
    df = ansi_spark.createDataFrame([(r,) for r, _ in DATE_CASES], "raw string")
    got = dict(df.select("raw", to_calendar_date("raw").alias("d")).collect())
    assert got == dict(DATE_CASES)


def test_date_rule_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2015-03-31T23:00:00-04:00",)], "raw string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "Pacific/Auckland", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            assert df.select(to_calendar_date("raw")).first()[0] == datetime.date(2015, 3, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_safe_names_one_for_one():
    assert safe_name("communes (name)") == "communes__name_"
    assert safe_name("a=b;{c}") == "a_b__c_"
    assert safe_name("Température") == "Température"
    assert safe_name("a.b") == "a.b"
    assert safe_name("x,y\tz\nw") == "x_y_z_w"
    assert safe_name(safe_name("Vent moyen 10 mn")) == safe_name("Vent moyen 10 mn")


def test_safe_names_collision_fails():
    with pytest.raises(ColumnNameCollisionError):
        safe_names(["a b", "a(b"])


def test_sanitize_columns_renames_in_one_projection(spark):
    df = spark.createDataFrame([("1", "2")], "`communes (name)` string, `Température` string")
    out = sanitize_columns(df)
    assert out.columns == ["communes__name_", "Température"]
    assert out.first() == ("1", "2")


def test_rules_stay_jvm_side(spark):
    df = spark.createDataFrame([("1.5", "2015-01-01")], "n string, d string")
    plan = df.select(to_int_truncated("n"), to_calendar_date("d"), to_plain_double(F.col("n")))
    assert not runs_python(plan_text(plan))
