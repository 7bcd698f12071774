"""The two aggregation levels of the variability features.

Monthly statistics summarise each (entity, year, month); the year-over-year deviation then
measures how much each calendar month's statistic moves from one year to the next. Both are
hash aggregations with a map-side partial step, so a hot town is reduced inside each task
before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONTHLY_COLUMNS = ("avg_temp", "min_temp", "max_temp")
FEATURE_COLUMNS = ("std_avg_temp", "std_min_temp", "std_max_temp")
DEFAULT_ENTITY = ("Communes",)


def monthly_stats(
    rows: DataFrame, entity: Sequence[str] = DEFAULT_ENTITY, measure: str = "Temperature"
) -> DataFrame:
    """Mean, minimum and maximum of the non-NULL measure per (entity, year, month).

    A NULL year and month form their own group; a group with no non-NULL reading gets NULLs.
    """
    m = F.col(measure)
    return rows.groupBy(*entity, "year", "month").agg(
        F.avg(m).alias("avg_temp"),
        F.min(m).alias("min_temp"),
        F.max(m).alias("max_temp"),
    )


def monthly_partials(
    rows: DataFrame, keys: Sequence[str], measure: str = "Temperature"
) -> DataFrame:
    """Sum, count, minimum and maximum of the measure per group of ``keys``.

    Partials of finer groups combine exactly into :func:`monthly_stats` of coarser ones (see
    :func:`combine_monthly_partials`), which lets a join run on partials instead of readings.
    """
    m = F.col(measure)
    return rows.groupBy(*keys).agg(
        F.sum(m).alias("_sum"),
        F.count(m).alias("_n"),
        F.min(m).alias("_min"),
        F.max(m).alias("_max"),
    )


def merge_partials(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Partial aggregates of coarser groups ``keys``, from those of finer groups."""
    return partials.groupBy(*keys).agg(
        F.sum("_sum").alias("_sum"),
        F.sum("_n").alias("_n"),
        F.min("_min").alias("_min"),
        F.max("_max").alias("_max"),
    )


def combine_monthly_partials(
    partials: DataFrame, entity: Sequence[str] = DEFAULT_ENTITY
) -> DataFrame:
    """Merge partial aggregates into the monthly statistics of :func:`monthly_stats`."""
    total = F.sum("_sum")
    count = F.sum("_n")
    return partials.groupBy(*entity, "year", "month").agg(
        F.when(count > 0, total.cast("double") / count).alias("avg_temp"),
        F.min("_min").alias("min_temp"),
        F.max("_max").alias("max_temp"),
    )


def year_over_year_stddev(
    monthly: DataFrame, entity: Sequence[str] = DEFAULT_ENTITY
) -> DataFrame:
    """Sample standard deviation (divisor n - 1) of each monthly statistic across years.

    Each year counts once, NULLs are ignored, and fewer than two values give NULL. One row per
    (entity, month).
    """
    return monthly.groupBy(*entity, "month").agg(
        F.stddev_samp("avg_temp").alias("std_avg_temp"),
        F.stddev_samp("min_temp").alias("std_min_temp"),
        F.stddev_samp("max_temp").alias("std_max_temp"),
    )


def _known_months(monthly: DataFrame) -> DataFrame:
    return monthly.dropna(subset=["year", "month", "avg_temp"])


def temperature_trends(monthly: DataFrame, entity: Sequence[str] = DEFAULT_ENTITY) -> DataFrame:
    """How fast the monthly mean changes over the years, per (entity, month).

    ``trend`` is the slope of the least-squares line over calendar years, NULL with one year.
    """
    return _known_months(monthly).groupBy(*entity, "month").agg(
        F.count("*").alias("years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.avg("avg_temp").alias("mean_temp"),
        F.regr_slope("avg_temp", "year").alias("trend"),
    )


def monthly_anomalies(monthly: DataFrame, entity: Sequence[str] = DEFAULT_ENTITY) -> DataFrame:
    """How far each monthly mean lies from the mean of the same month in all other years.

    ``usual_temp`` and ``anomaly`` are NULL without another year. A window holds one row a year.
    """
    months = Window.partitionBy(*entity, "month")
    others = F.count("*").over(months) - 1
    rest = F.sum("avg_temp").over(months) - F.col("avg_temp")
    found = _known_months(monthly).withColumn("usual_temp", F.when(others > 0, rest / others))
    anomaly = (F.col("avg_temp") - F.col("usual_temp")).alias("anomaly")
    return found.select(*entity, "year", "month", "avg_temp", "usual_temp", anomaly)
