"""Incremental monthly aggregates for readings that keep arriving as new files.

A Structured Streaming query watches a folder of reading files. Each micro-batch is typed,
filtered to named readings of large towns and reduced to partial aggregates (sum, count, minimum
and maximum of the temperature) per (town, year, month). The partials of batch ``n`` are written
to their own folder ``batch=n``, replacing it, so a batch replayed after a failure rewrites the
same rows and the result stays exactly-once. No state is held by the stream itself: the monthly
statistics and the variability features are combined from all partials on demand, exactly equal
to a batch run over the same files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from seasonvar.operators.cleaning import READINGS_TABLE, ReadingColumns, clean_dimension
from seasonvar.operators.enrich import (
    MAX_BROADCAST_ROWS,
    choose_strategy,
    join_large_towns,
    large_town_keys,
)
from seasonvar.operators.stats import (
    DEFAULT_ENTITY,
    combine_monthly_partials,
    merge_partials,
    monthly_partials,
    year_over_year_stddev,
)
from seasonvar.plans.features import POPULATION_THRESHOLD, named_readings
from seasonvar.sources.files import INPUT_SEPARATOR, read_parquet

# The readings table's columns, all text, in the export's order.
READING_FIELDS = (
    "station_id", "obs_time", "town_name", "town_code", "temperature", "station_name",
    "sea_pressure", "humidity", "wind_mean_10mn", "rain_3h", "latitude", "longitude",
    "altitude", "region_name", "dew_point", "visibility", "cloud_cover",
    "pressure_change_3h", "gust_10mn",
)
READING_SCHEMA = StructType([StructField(n, StringType(), True) for n in READING_FIELDS])
# The first five fields of the ';' text export, all text; the reader drops the fields after them.
EXPORT_FIELDS = ("ID station", "Date", "communes (name)", "communes (code)", "Température")
EXPORT_SCHEMA = StructType([StructField(n, StringType(), True) for n in EXPORT_FIELDS])
FORMATS = ("parquet", "csv")


def start_monthly_partials(
    spark: SparkSession,
    readings_dir: str,
    towns_raw: DataFrame,
    partials_dir: str,
    checkpoint_dir: str,
    *,
    file_glob: str | None = None,
    fmt: str = "parquet",
    schema: StructType | None = None,
    columns: ReadingColumns | None = None,
    entity: Sequence[str] = DEFAULT_ENTITY,
    measure: str = "int",
    code_match: str = "int",
    threshold: int = POPULATION_THRESHOLD,
    strategy: str = "auto",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that turns new reading files into monthly partials.

    ``fmt`` is ``parquet`` (the readings table's columns) or ``csv`` (';' text with the export
    header; its fields are taken by position, so the header line only has to be present).
    ``file_glob`` restricts the watched folder to matching file names. With ``available_now``
    the query processes every file present and stops; otherwise it keeps watching. The town
    table is read once and its large-town keys broadcast after a size check. ``entity``,
    ``measure`` and ``code_match`` mean what they mean for the batch features.
    """
    entity = tuple(entity)
    keys = large_town_keys(clean_dimension(towns_raw, code_match=code_match), threshold)
    how = choose_strategy(keys, strategy, MAX_BROADCAST_ROWS)
    groups = [*entity, "year", "month"]

    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; expected one of {FORMATS}")
    default_schema = READING_SCHEMA if fmt == "parquet" else EXPORT_SCHEMA
    reader = spark.readStream.schema(schema or default_schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        raw = reader.option("header", True).option("sep", INPUT_SEPARATOR).csv(readings_dir)
    else:
        raw = reader.parquet(readings_dir)
    readings = named_readings(raw, columns, measure)
    needed = list(dict.fromkeys(["CodePostal", *entity, "year", "month", "Temperature"]))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*needed)
        if how == "broadcast":
            partials = monthly_partials(join_large_towns(rows, keys, how, code_match), groups)
        else:
            # As in the batch job: reduce the readings per code before the shuffled join.
            finer = monthly_partials(rows, list(dict.fromkeys(["CodePostal", *groups])))
            partials = merge_partials(join_large_towns(finer, keys, how, code_match), groups)
        partials.write.mode("overwrite").parquet(f"{partials_dir}/batch={batch_id}")

    writer = readings.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def features_from_partials(
    spark: SparkSession, partials_dir: str, entity: Sequence[str] = DEFAULT_ENTITY
) -> DataFrame:
    """Variability features combined from every batch's monthly partials.

    At least one micro-batch must have run, so that ``partials_dir`` exists. ``entity`` must be
    the one the stream grouped by.
    """
    partials = read_parquet(spark, partials_dir).drop("batch")
    return year_over_year_stddev(combine_monthly_partials(partials, tuple(entity)), tuple(entity))


def monthly_stats_from_partials(
    spark: SparkSession, partials_dir: str, entity: Sequence[str] = DEFAULT_ENTITY
) -> DataFrame:
    """Monthly statistics combined from every batch's monthly partials (see
    :func:`features_from_partials`)."""
    partials = read_parquet(spark, partials_dir).drop("batch")
    return combine_monthly_partials(partials, tuple(entity))
