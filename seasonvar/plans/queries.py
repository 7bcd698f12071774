"""Ready-made jobs over a data folder, one per question the library answers.

Each function takes a session and a data folder holding ``weather_obs.parquet``,
``town_population.parquet`` and ``weather_csv_lines.parquet``, and returns a DataFrame. Jobs
that write a result put it under the session's shared work folder (see
:func:`seasonvar.sources.tables.output_path`), one folder per job and data folder, and return
what they wrote, read back. Running the same job again replaces that folder, so a DataFrame
returned by the earlier run should be used (or collected) before the rerun.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from seasonvar.functions import casts, names
from seasonvar.operators import cleaning, clustering, enrich, stats
from seasonvar.operators.persist import persist
from seasonvar.operators.stats import FEATURE_COLUMNS
from seasonvar.plans import clusters as cluster_plan
from seasonvar.plans import comparisons
from seasonvar.plans import features as feature_plan
from seasonvar.sources import files
from seasonvar.streaming.monthly import features_from_partials, start_monthly_partials
from seasonvar.sources.tables import (
    DELIVERIES,
    READING_LINES,
    READINGS,
    TOWNS,
    output_path,
    read_data_table,
    table_path,
)


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_data_table(spark, data_dir, READINGS)


def _towns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_data_table(spark, data_dir, TOWNS)


def _named(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_plan.named_readings(_readings(spark, data_dir))


def _dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_dimension(_towns(spark, data_dir))


def _result_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The job's result folder for one data folder: a rerun on the same data replaces it, and
    results of different data folders never overwrite each other."""
    tag = hashlib.sha1(data_dir.encode()).hexdigest()[:12]
    return output_path(spark, f"{job}/{tag}")


# Scans, names and typing ------------------------------------------------------------------


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings table as stored: every column and row, all text."""
    return _readings(spark, data_dir)


def sanitize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Safe column names for the header line of the text delivery of readings.

    Returns ``position int`` (from 1), ``source_name`` as written and ``column_name``. The query
    fails when two names collide after sanitizing.
    """
    lines = read_data_table(spark, data_dir, READING_LINES)
    header = lines.where(F.col("line_no") == 0).select(
        F.posexplode(F.split(F.col("line"), ";", -1)).alias("pos", "source_name")
    )
    named = header.select(
        (F.col("pos") + 1).cast("int").alias("position"),
        "source_name",
        names.safe_name_expr("source_name").alias("column_name"),
    )
    # A header has a few dozen names, so the window per name is tiny; a collision fails the
    # query when it runs rather than silently keeping two equal names.
    clashes = F.count(F.lit(1)).over(Window.partitionBy("column_name"))
    collision = F.raise_error(
        F.concat(F.lit("column names collide after sanitizing: "), F.col("column_name"))
    )
    return named.select(
        "position",
        "source_name",
        F.when(clashes > 1, collision).otherwise(F.col("column_name")).alias("column_name"),
    )


def cast_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct reading time text with the calendar date it stands for."""
    raw = _readings(spark, data_dir).select(F.col("obs_time").alias("raw")).distinct()
    return raw.select("raw", casts.to_calendar_date("raw").alias("obs_date"))


def year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct reading time text with its date, calendar year and month."""
    raw = _readings(spark, data_dir).select(F.col("obs_time").alias("raw")).distinct()
    date = casts.to_calendar_date("raw")
    return raw.select(
        "raw",
        date.alias("obs_date"),
        casts.calendar_year(date).alias("year"),
        casts.calendar_month(date).alias("month"),
    )


def cast_int_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct numeric text of readings and towns with the whole number it stands for."""
    readings = _readings(spark, data_dir).select(F.col("temperature").alias("raw"))
    # One scan of the town table yields both of its numeric columns.
    towns = _towns(spark, data_dir).select(F.explode(F.array("CODGEO", "Population")).alias("raw"))
    raw = readings.unionByName(towns).where(F.col("raw").isNotNull()).distinct()
    return raw.select("raw", casts.to_int_truncated("raw").alias("value"))


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings: date, town name and code text, whole-number temperature, year, month."""
    return cleaning.clean_observations(_readings(spark, data_dir))


def clean_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The town table typed as integer code and integer population, repeats kept."""
    return _dimension(spark, data_dir)


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings that carry a town name."""
    return _named(spark, data_dir)


# Enrichment -------------------------------------------------------------------------------


def left_join_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named readings with their town's population, keeping readings that find no town."""
    return enrich.left_join_enrich(_named(spark, data_dir), _dimension(spark, data_dir))


def left_join_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enrichment join forced to a broadcast hash join."""
    return enrich.left_join_enrich(
        _named(spark, data_dir), _dimension(spark, data_dir), strategy="broadcast"
    )


def left_join_sort_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enrichment join forced to a shuffled sort-merge join."""
    return enrich.left_join_enrich(
        _named(spark, data_dir), _dimension(spark, data_dir), strategy="sort_merge"
    )


def large_town_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named readings of towns with at least 1000 residents, with the population."""
    return enrich.large_town_rows(_named(spark, data_dir), _dimension(spark, data_dir))


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the enrichment join per outcome: which readings reach the features, and why
    the others do not (missing, non-numeric or unknown code, unknown or small population)."""
    return enrich.enrichment_coverage(_named(spark, data_dir), _dimension(spark, data_dir))


def filter_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enrichment join followed by the inclusive population filter of 1000."""
    joined = enrich.left_join_enrich(_named(spark, data_dir), _dimension(spark, data_dir))
    return cleaning.filter_min_population(joined, feature_plan.POPULATION_THRESHOLD)


# Aggregates -------------------------------------------------------------------------------


def monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, minimum and maximum temperature per town name, year and month in large towns."""
    return feature_plan.large_town_monthly_stats(_named(spark, data_dir), _dimension(spark, data_dir))


def year_over_year_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample deviation across years of each monthly statistic, per town name and month."""
    return stats.year_over_year_stddev(monthly_stats(spark, data_dir))


def variability_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-to-year variability of monthly temperature per town name and month (large towns)."""
    return feature_plan.variability_features(_readings(spark, data_dir), _towns(spark, data_dir))


def variability_features_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """The variability features per town code text, so towns sharing a name stay apart."""
    return feature_plan.variability_features(
        _readings(spark, data_dir), _towns(spark, data_dir), entity=("CodePostal",)
    )


def variability_features_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """The variability features over readings kept as their written decimal values."""
    return feature_plan.variability_features(
        _readings(spark, data_dir), _towns(spark, data_dir), measure="double"
    )


def variability_features_text_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The variability features with readings joined to towns by exact code text."""
    return feature_plan.variability_features(
        _readings(spark, data_dir), _towns(spark, data_dir), code_match="text"
    )


def _latest_monthly_stats(
    spark: SparkSession, data_dir: str, delivered: str = "true"
) -> DataFrame:
    rows = read_data_table(spark, data_dir, DELIVERIES).where(delivered)
    latest = cleaning.latest_versions(rows)
    named = feature_plan.named_readings(latest)
    return feature_plan.large_town_monthly_stats(named, _dimension(spark, data_dir))


def variability_features_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The variability features with each delivered reading counted once, in its latest version."""
    return stats.year_over_year_stddev(_latest_monthly_stats(spark, data_dir))


def temperature_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast each town warms or cools in each calendar month, over latest readings."""
    return stats.temperature_trends(_latest_monthly_stats(spark, data_dir))


def monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unusually warm or cold each month was in each town, over latest readings."""
    return stats.monthly_anomalies(_latest_monthly_stats(spark, data_dir))


def station_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """The variability features per station, so stations of one town can be compared."""
    return feature_plan.variability_features(
        _readings(spark, data_dir), _towns(spark, data_dir), entity=("station_id",)
    )


def persist_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The variability features cached at ``MEMORY_AND_DISK`` for repeated use."""
    return persist(variability_features(spark, data_dir), "MEMORY_AND_DISK")


# Sinks ------------------------------------------------------------------------------------


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The variability features written as uncompressed Parquet and read back."""
    out = _result_dir(spark, "parquet_sink", data_dir)
    files.write_parquet(variability_features(spark, data_dir), out)
    return files.read_parquet(spark, out)


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The variability features written as ``,``-separated text with a header and read back."""
    out = _result_dir(spark, "csv_sink", data_dir)
    features = variability_features(spark, data_dir)
    files.write_delimited(features, out)
    return files.read_written(spark, out, features.schema, fmt="csv")


# Clustering -------------------------------------------------------------------------------


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete feature rows with their assembled vector unpacked into three columns."""
    features = clustering.complete_rows(variability_features(spark, data_dir))
    assembled = clustering.assemble_features(features)
    return assembled.select(
        "Communes",
        "month",
        *clustering.vector_columns(clustering.VECTOR_COLUMN, ["vec_avg", "vec_min", "vec_max"]),
    )


def variability_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job on both deliveries: features, k-means with k = 10, labelled rows as Parquet.

    Fails before writing anything when a feature row holds a NULL deviation.
    """
    return cluster_plan.variability_clusters(
        spark,
        read_data_table(spark, data_dir, DELIVERIES),
        _towns(spark, data_dir),
        _result_dir(spark, "variability_clusters", data_dir),
    ).rows


def variability_clusters_skip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job, leaving out feature rows with a NULL deviation."""
    return cluster_plan.variability_clusters(
        spark,
        _readings(spark, data_dir),
        _towns(spark, data_dir),
        _result_dir(spark, "variability_clusters_skip", data_dir),
        on_invalid="skip",
    ).rows


def variability_cluster_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted centres of the complete feature rows, with the number of rows in each."""
    features = variability_features(spark, data_dir)
    with cluster_plan.fitted_clusters(features, on_invalid="skip") as (_, fitted):
        return clustering.fitted_centres(spark, fitted)


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k-means fit on the complete feature rows, as its centres and their sizes."""
    return variability_cluster_centres(spark, data_dir)


def kmeans_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled complete feature rows, each flagged with whether its label is a nearest centre."""
    features = clustering.complete_rows(variability_features(spark, data_dir))
    with cluster_plan.fitted_clusters(features) as (_, fitted):
        labelled = fitted.transform(features, keep=["Communes", "month", *FEATURE_COLUMNS])
    return labelled.withColumn("is_nearest", fitted.is_nearest(F.col("prediction")))


def town_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Towns grouped by how their variability runs through the year, written as Parquet."""
    features = variability_features_deduplicated(spark, data_dir)
    return comparisons.town_clusters(spark, features, _result_dir(spark, "town_clusters", data_dir))


def cluster_count_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusterings of the town-months with 2 to 20 clusters, to judge whether 10 suit the data."""
    return comparisons.compare_cluster_counts(
        spark, variability_features_deduplicated(spark, data_dir)
    )


def cluster_membership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which town-months move to another cluster when the second delivery arrives."""
    first = stats.year_over_year_stddev(_latest_monthly_stats(spark, data_dir, "delivery_no = 1"))
    return comparisons.membership_changes(first, variability_features_deduplicated(spark, data_dir))


# Incremental ---------------------------------------------------------------------------------


def variability_features_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The variability features built by the streaming job from the readings files.

    The stream processes every file of the readings table and stops; its monthly partials are
    then combined into the features. Each call starts anew in a folder of its own, so a replaced
    table is read again.
    """
    root = f"{_result_dir(spark, 'variability_features_incremental', data_dir)}/{uuid.uuid4().hex}"
    query = start_monthly_partials(
        spark,
        f"{table_path(data_dir, READINGS)}*",
        _towns(spark, data_dir),
        f"{root}/partials",
        f"{root}/checkpoint",
    )
    query.awaitTermination()
    return features_from_partials(spark, f"{root}/partials")
