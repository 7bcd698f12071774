"""Median and extreme temperatures, kept up to date without reading old deliveries again.

Each delivery leaves one summary per town and month: its number of readings and a quantile sketch that
holds a bounded sample of them. Summaries merge, so the result over all deliveries needs only them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SKETCH_SIZE = 8_192
"""Readings that a sketch keeps at its finest level. Ranks are then within 0.2 percent of all readings;
an error that large lies over seven standard deviations out."""

SHARES = {"p01": 0.01, "median": 0.5, "p99": 0.99}


def summaries(readings: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """One row per ``Communes`` and ``month``: ``readings`` and ``sketch``. Rows without a month or a temperature
    don't count. Tasks sketch their own rows first, so a busy town is spread."""
    known = readings.where("month is not null and Temperature is not null")
    value = F.col("Temperature").cast("double")
    return known.groupBy("Communes", "month").agg(
        F.count("*").alias("readings"), F.kll_sketch_agg_double(value, sketch_size).alias("sketch")
    )


def add_delivery(readings: DataFrame, folder: str, delivery: int, sketch_size: int = SKETCH_SIZE) -> None:
    """Store the summary of one delivery's readings. A delivery that is stored already stays as it is."""
    path = f"{folder}/delivery={int(delivery)}"
    summaries(readings, sketch_size).write.mode("ignore").parquet(path)


def temperature_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Percentiles per town and calendar month, from the stored summaries alone.

    Returns ``Communes``, ``month``, ``readings``, ``p01``, ``median`` and ``p99``. Each percentile is a temperature that was
    read, with a rank within 0.2 percent of the exact one.
    """
    merged = spark.read.parquet(folder).groupBy("Communes", "month").agg(
        F.sum("readings").alias("readings"), F.kll_merge_agg_double("sketch").alias("sketch")
    )
    quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in SHARES.items()]
    return merged.select("Communes", "month", "readings", *quantiles)
