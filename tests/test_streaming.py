"""The streaming job equals the batch job over the same files, as files arrive in steps."""

import pytest
from compare import same_rows
from conftest import data_dir
from pyspark.sql import functions as F

from seasonvar.plans.features import variability_features
from seasonvar.sources.files import write_delimited
from seasonvar.sources.tables import read_data_table
from seasonvar.streaming import (
    features_from_partials,
    monthly_stats_from_partials,
    start_monthly_partials,
)


@pytest.mark.parametrize("strategy", ["auto", "sort_merge"])
def test_stream_in_two_deliveries_equals_batch(spark, tmp_out, strategy):
    base = data_dir("sf0.001")
    readings = read_data_table(spark, base, "weather_obs")
    towns = read_data_table(spark, base, "town_population")
    first = readings.where(F.crc32("station_id") % 2 == 0)
    second = readings.where(F.crc32("station_id") % 2 == 1)
    landing = tmp_out + "/landing"
    first.write.mode("append").parquet(landing)
    args = (spark, landing, towns, tmp_out + "/partials", tmp_out + "/checkpoint")

    start_monthly_partials(*args, strategy=strategy).awaitTermination()
    got = features_from_partials(spark, tmp_out + "/partials").toPandas()
    assert same_rows(got, variability_features(first, towns).toPandas()) is None

    second.write.mode("append").parquet(landing)
    start_monthly_partials(*args, strategy=strategy).awaitTermination()
    got = features_from_partials(spark, tmp_out + "/partials").toPandas()
    assert same_rows(got, variability_features(readings, towns).toPandas()) is None

    # A third run finds no new file and leaves the result unchanged.
    start_monthly_partials(*args, strategy=strategy).awaitTermination()
    again = features_from_partials(spark, tmp_out + "/partials").toPandas()
    assert same_rows(again, got) is None
    assert monthly_stats_from_partials(spark, tmp_out + "/partials").count() > 0


def test_stream_of_text_deliveries_equals_batch(spark, tmp_out):
    base = data_dir("sf0.001")
    readings = read_data_table(spark, base, "weather_obs")
    towns = read_data_table(spark, base, "town_population")
    export = readings.select(
        F.col("station_id").alias("ID station"),
        F.col("obs_time").alias("Date"),
        F.col("town_name").alias("communes (name)"),
        F.col("town_code").alias("communes (code)"),
        F.col("temperature").alias("Température"),
        F.col("station_name").alias("Nom station"),
    )
    write_delimited(export, tmp_out + "/landing", sep=";")
    start_monthly_partials(
        spark, tmp_out + "/landing", towns, tmp_out + "/partials", tmp_out + "/checkpoint", fmt="csv"
    ).awaitTermination()
    got = features_from_partials(spark, tmp_out + "/partials").toPandas()
    assert same_rows(got, variability_features(readings, towns).toPandas()) is None


def test_stream_options_match_the_batch_features(spark, tmp_out):
    base = data_dir("sf0.001")
    readings = read_data_table(spark, base, "weather_obs")
    towns = read_data_table(spark, base, "town_population")
    options = {"entity": ("CodePostal",), "measure": "double", "code_match": "text"}
    start_monthly_partials(
        spark, base, towns, tmp_out + "/partials", tmp_out + "/checkpoint",
        file_glob="weather_obs.parquet", **options,
    ).awaitTermination()
    got = features_from_partials(spark, tmp_out + "/partials", entity=options["entity"]).toPandas()
    assert same_rows(got, variability_features(readings, towns, **options).toPandas()) is None


def test_one_file_per_batch_combines_exactly(spark, tmp_out):
    base = data_dir("sf0.001")
    readings = read_data_table(spark, base, "weather_obs")
    towns = read_data_table(spark, base, "town_population")
    readings.repartition(3).write.parquet(tmp_out + "/landing")
    query = start_monthly_partials(
        spark, tmp_out + "/landing", towns, tmp_out + "/partials", tmp_out + "/checkpoint",
        max_files_per_trigger=1,
    )
    query.awaitTermination()
    batches = spark.read.parquet(tmp_out + "/partials").select("batch").distinct().count()
    assert batches == 3
    got = features_from_partials(spark, tmp_out + "/partials").toPandas()
    assert same_rows(got, variability_features(readings, towns).toPandas()) is None
