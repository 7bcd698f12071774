"""The features do not depend on join strategy, session settings, layout or file format."""

import pytest
from compare import same_rows
from conftest import data_dir

from seasonvar.plans.features import variability_features
from seasonvar.sources.files import read_delimited, write_delimited
from seasonvar.sources.tables import read_data_table


@pytest.fixture(scope="module")
def inputs(spark):
    base = data_dir("sf0.001")
    return (
        read_data_table(spark, base, "weather_obs"),
        read_data_table(spark, base, "town_population"),
    )


@pytest.fixture(scope="module")
def expected(inputs):
    return variability_features(*inputs, strategy="broadcast").toPandas()


@pytest.mark.parametrize("strategy", ["sort_merge", "auto"])
def test_join_strategy(inputs, expected, strategy):
    got = variability_features(*inputs, strategy=strategy).toPandas()
    assert same_rows(got, expected) is None


def test_tiny_broadcast_limit_takes_the_shuffled_route(inputs, expected):
    got = variability_features(*inputs, max_broadcast_rows=10).toPandas()
    assert same_rows(got, expected) is None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_ansi_mode(spark, inputs, expected, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        got = variability_features(*inputs).toPandas()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert same_rows(got, expected) is None


def test_time_zone_and_shuffle_partitions(spark, inputs, expected):
    tz = spark.conf.get("spark.sql.session.timeZone")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        got = variability_features(*inputs).toPandas()
    finally:
        spark.conf.set("spark.sql.session.timeZone", tz)
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert same_rows(got, expected) is None


def test_input_partitioning(inputs, expected):
    readings, towns = inputs
    got = variability_features(readings.repartition(7), towns.repartition(3)).toPandas()
    assert same_rows(got, expected) is None


def test_delimited_text_with_export_header_gives_the_same_features(spark, inputs, expected, tmp_out):
    readings, towns = inputs
    export = readings.select(
        readings.obs_time.alias("Date"),
        readings.town_name.alias("communes (name)"),
        readings.town_code.alias("communes (code)"),
        readings.temperature.alias("Température"),
        readings.station_id.alias("ID station"),
    )
    write_delimited(export, tmp_out + "/readings", sep=";")
    write_delimited(towns, tmp_out + "/towns", sep=";")
    got = variability_features(
        read_delimited(spark, tmp_out + "/readings"), read_delimited(spark, tmp_out + "/towns")
    ).toPandas()
    assert same_rows(got, expected) is None
