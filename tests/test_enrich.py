"""Join semantics: repeated codes multiply, unmatched readings stay, NULL codes match nothing."""

import pytest
from plan_text import plan_text
from pyspark.sql import functions as F

from seasonvar.operators import (
    clean_dimension,
    clean_observations,
    filter_min_population,
    fits_broadcast,
    large_town_rows,
    left_join_enrich,
)
from seasonvar.operators.enrich import enrichment_coverage, hot_keys
from seasonvar.operators.persist import STORAGE_LEVELS, persist

READING_SCHEMA = "obs_time string, town_name string, town_code string, temperature string"
# Invented readings and towns with odd keys: repeats, NULLs, padded and alphanumeric codes.
READINGS = [
    ("2020-01-01T00:00:00+01:00", "A", "01001", "280.5"),
    ("2020-01-01T00:00:00+01:00", "A", "01001", "280.5"),
    ("2020-01-02T00:00:00+01:00", "B", "1002", "270"),
    ("2020-01-03T00:00:00+01:00", "C", None, "260"),
    ("2020-01-04T00:00:00+01:00", "D", "2A004", "250"),
    ("2020-01-05T00:00:00+01:00", "E", "77777", None),
    ("2020-01-06T00:00:00+01:00", "F", " 1003", "240"),
]
TOWNS = [
    ("1001", "1000"),
    ("01001", "2000"),
    ("1002", "999"),
    ("1003", "NA"),
    (None, "5000"),
    ("2A004", "9000"),
]


@pytest.fixture()
def sides(spark):
    readings = clean_observations(spark.createDataFrame(READINGS, READING_SCHEMA))
    towns = clean_dimension(spark.createDataFrame(TOWNS, "CODGEO string, Population string"))
    return readings, towns


@pytest.mark.parametrize("strategy", ["broadcast", "sort_merge", "auto"])
def test_left_join_semantics(sides, strategy):
    readings, towns = sides
    got = sorted(
        ((r.Communes, r.CodePostal, r.Population) for r in left_join_enrich(readings, towns, strategy).collect()),
        key=str,
    )
    assert got == sorted(
        [
            ("A", "01001", 1000), ("A", "01001", 2000),
            ("A", "01001", 1000), ("A", "01001", 2000),
            ("B", "1002", 999),
            ("C", None, None),
            ("D", "2A004", None),
            ("E", "77777", None),
            ("F", " 1003", None),
        ],
        key=str,
    )


@pytest.mark.parametrize("strategy", ["broadcast", "sort_merge"])
def test_large_town_rows_equal_join_then_filter(sides, strategy):
    readings, towns = sides
    direct = sorted(map(tuple, large_town_rows(readings, towns, strategy=strategy).collect()), key=str)
    filtered = sorted(map(tuple, filter_min_population(left_join_enrich(readings, towns)).collect()), key=str)
    assert direct == filtered
    assert len(direct) == 4


def test_join_output_columns(sides):
    readings, towns = sides
    assert left_join_enrich(readings, towns).columns == [
        "CodePostal", "Date", "Communes", "Temperature", "year", "month", "Population"
    ]


def test_bounded_size_check(spark):
    df = spark.range(100)
    assert fits_broadcast(df, 100)
    assert not fits_broadcast(df, 99)


def test_unknown_strategy_fails(sides):
    with pytest.raises(ValueError):
        left_join_enrich(*sides, strategy="nested_loop")


def test_persist_levels(spark):
    df = spark.range(3)
    assert persist(df, None) is df
    for level in STORAGE_LEVELS:
        cached = persist(spark.range(3), level)
        assert cached.count() == 3
        assert cached.storageLevel == STORAGE_LEVELS[level]
        cached.unpersist()
    with pytest.raises(ValueError):
        persist(df, "OFF_HEAP_SOMETIMES")


def _hot_readings(spark):
    """Invented readings where one code holds most rows, plus a few other codes and a NULL."""
    rows = [(f"2020-01-{1 + i % 28:02d}T00:00:00+01:00", "Hot", "01001", f"{270 + i % 9}.5") for i in range(300)]
    rows += [("2020-02-01T00:00:00+01:00", "B", "1002", "270"), ("2020-02-02T00:00:00+01:00", "C", None, "1")]
    return clean_observations(spark.createDataFrame(rows, READING_SCHEMA))


@pytest.mark.parametrize("join", ["left", "large"])
def test_salted_merge_join_equals_broadcast(spark, sides, join):
    readings = _hot_readings(spark)
    towns = sides[1]
    if join == "left":
        salted = left_join_enrich(readings, towns, "sort_merge", hot_rows=50)
        plain = left_join_enrich(readings, towns, "broadcast")
    else:
        salted = large_town_rows(readings, towns, strategy="sort_merge", hot_rows=50)
        plain = large_town_rows(readings, towns, strategy="broadcast")
    assert sorted(map(tuple, salted.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
    assert "SortMergeJoin" in plan_text(salted) and "_salt" in plan_text(salted)


# Invented code texts of readings: one huge code, many equally hot ones, many readings without one.
SKEWED_CODES = {
    "one huge code": ["1001"] * 300 + ["1002", None],
    "more hot codes than are split": [code for code in ("1001", "1002", "1003", "7") for _ in range(40)] + ["1001"] * 50,
    "many readings without a code": [None] * 300 + ["1001", "2A004"],
}


@pytest.mark.parametrize("case", SKEWED_CODES)
def test_skewed_codes_are_split_and_lose_nothing(spark, sides, case):
    rows = [("2020-01-01T00:00:00+01:00", "T", code, "270") for code in SKEWED_CODES[case]]
    readings = clean_observations(spark.createDataFrame(rows, READING_SCHEMA).repartition(4))
    salted = left_join_enrich(readings, sides[1], "sort_merge", hot_rows=10, max_hot_keys=2)
    plain = left_join_enrich(readings, sides[1], "broadcast")
    assert sorted(map(tuple, salted.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
    assert "SortMergeJoin" in plan_text(salted) and "_salt" in plan_text(salted)


def test_hot_keys_are_bounded_and_split_by_size(spark):
    facts = spark.range(1000).select(F.when(F.col("id") < 600, 1).otherwise(F.col("id") % 8 + 2).alias("_town_key"))
    assert {tuple(r) for r in hot_keys(facts, hot_rows=100).collect()} == {(1, 6)}
    assert hot_keys(facts, hot_rows=10).count() == 9
    assert {tuple(r) for r in hot_keys(facts, hot_rows=10, max_keys=3).collect()} == {(1, 60)}


@pytest.mark.parametrize("strategy", ["broadcast", "sort_merge"])
def test_enrichment_coverage(sides, strategy):
    readings, towns = sides
    got = {r.outcome: (r.rows, r.codes) for r in enrichment_coverage(readings, towns, strategy=strategy).collect()}
    assert got == {
        "large_town": (4, 1),
        "small_town": (1, 1),
        "missing_code": (1, 0),
        "non_numeric_code": (1, 1),
        "unmatched_code": (1, 1),
        "unknown_population": (1, 1),
    }


def test_codes_beyond_the_integer_range_are_numbers_without_a_town(spark, sides):
    rows = [("2020-01-01T00:00:00+01:00", "T", "99999999999", "270")]
    readings = clean_observations(spark.createDataFrame(rows, READING_SCHEMA))
    assert [tuple(r) for r in enrichment_coverage(readings, sides[1]).collect()] == [("unmatched_code", 1, 1)]
