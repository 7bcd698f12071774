"""A case small enough to check by hand: typing, name filter, join, threshold, both levels."""

import math

import pytest

from seasonvar.operators import (
    NullFeatureError,
    clean_dimension,
    clean_observations,
    filter_named,
)
from seasonvar.plans import cluster_features, large_town_monthly_stats, variability_features

# Invented readings: (Date, communes (name), communes (code), Température) as delivered.
READINGS = [
    ("2019-01-05T03:00:00+01:00", "Alpha", "01001", "270.95"),
    ("2019-01-20T03:00:00+01:00", "Alpha", "01001", "274.15"),
    ("2020-01-05T03:00:00+01:00", "Alpha", "01001", "275.55"),
    ("2020-01-31T23:00:00-04:00", "Alpha", "02002", "281.05"),
    ("2020-01-10T03:00:00+01:00", "Alpha", "01001", None),
    ("2020-02-01T00:00:00+01:00", "Alpha", "01001", "280.00"),
    ("2019-01-05T03:00:00+01:00", None, "01001", "300.00"),
    ("2019-01-05T03:00:00+01:00", "Beta", "03003", "285.00"),
    ("2019-01-05T03:00:00+01:00", "Gamma", "2A004", "290.00"),
    ("2019-01-05T03:00:00+01:00", "Delta", "99999", "290.00"),
]
# Invented towns: (CODGEO, Population).
TOWNS = [("1001", "1000"), ("02002", "5000"), ("03003", "999"), ("2A004", "60000")]
READING_SCHEMA = "`Date` string, `communes (name)` string, `communes (code)` string, `Température` string"


@pytest.fixture()
def raw(spark):
    readings = spark.createDataFrame(READINGS, READING_SCHEMA)
    towns = spark.createDataFrame(TOWNS, "CODGEO string, Population string")
    return readings, towns


@pytest.mark.parametrize("strategy", ["broadcast", "sort_merge", "auto"])
def test_monthly_stats(raw, strategy):
    readings, towns = raw
    named = filter_named(clean_observations(readings))
    monthly = large_town_monthly_stats(named, clean_dimension(towns), strategy=strategy)
    got = sorted(tuple(r) for r in monthly.collect())
    assert got == [
        ("Alpha", 2019, 1, 272.0, 270, 274),
        ("Alpha", 2020, 1, 278.0, 275, 281),
        ("Alpha", 2020, 2, 280.0, 280, 280),
    ]


@pytest.mark.parametrize("strategy", ["broadcast", "sort_merge"])
def test_features(raw, strategy):
    readings, towns = raw
    got = {(r.Communes, r.month): r for r in variability_features(readings, towns, strategy=strategy).collect()}
    assert set(got) == {("Alpha", 1), ("Alpha", 2)}
    jan = got[("Alpha", 1)]
    assert math.isclose(jan.std_avg_temp, 6 / math.sqrt(2))
    assert math.isclose(jan.std_min_temp, 5 / math.sqrt(2))
    assert math.isclose(jan.std_max_temp, 7 / math.sqrt(2))
    feb = got[("Alpha", 2)]
    assert feb.std_avg_temp is None and feb.std_min_temp is None and feb.std_max_temp is None


def test_text_codes_match_alphanumeric(raw):
    readings, towns = raw
    got = {r.Communes for r in variability_features(readings, towns, code_match="text").collect()}
    # Gamma's code '2A004' matches as text; Alpha's '01001' does not match '1001' as text.
    assert "Gamma" in got


def test_null_feature_fails_or_is_skipped(spark, raw, tmp_out):
    readings, towns = raw
    features = variability_features(readings, towns)
    with pytest.raises(NullFeatureError):
        cluster_features(spark, features, tmp_out + "/error", k=2)
    result = cluster_features(spark, features, tmp_out + "/skip", on_invalid="skip", k=2)
    rows = result.rows.collect()
    assert [(r.Communes, r.month) for r in rows] == [("Alpha", 1)]
    assert rows[0].prediction == 0
