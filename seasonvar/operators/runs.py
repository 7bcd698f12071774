"""Runs of calendar days: days without readings, and hot days in a row.

Readings are reduced to one row per station and day before anything is ordered. So a station's window
holds as many rows as it has days, however often it reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasonvar.functions.casts import to_calendar_date, to_plain_double

HOT = 298.15
"""Highest temperature of a hot day at least, in kelvin (25 degrees Celsius)."""

LEAST_DAYS = 3


def dated_temperatures(readings: DataFrame, keep: tuple[str, ...] = ("station_id",)) -> DataFrame:
    """Readings as ``day date`` and ``temperature double``, without those that lack either."""
    day, temperature = to_calendar_date("obs_time"), to_plain_double("temperature")
    typed = readings.select(*keep, day.alias("day"), temperature.alias("temperature"))
    return typed.where("day is not null and temperature is not null")


def reporting_gaps(readings: DataFrame) -> DataFrame:
    """Periods between two reported days in which a station delivered no temperature.

    Returns ``station_id``, ``first_day`` and ``last_day`` without a temperature, and ``days``, their
    number. Repeated and late rows change nothing but the days they cover. Time before a station's
    first temperature and after its last is no gap.
    """
    days = dated_temperatures(readings).select("station_id", "day").distinct()
    following = F.lead("day").over(Window.partitionBy("station_id").orderBy("day"))
    gaps = days.withColumn("following", following).where(F.datediff("following", "day") > 1)
    return gaps.select(
        "station_id",
        F.date_add("day", 1).alias("first_day"),
        F.date_sub("following", 1).alias("last_day"),
        (F.datediff("following", "day") - 1).cast("long").alias("days"),
    )


def daily_highs(readings: DataFrame) -> DataFrame:
    """The highest temperature of each station and day: ``station_id``, ``day`` and ``highest``."""
    highest = F.max("temperature").alias("highest")
    return dated_temperatures(readings).groupBy("station_id", "day").agg(highest)


def heat_waves(days: DataFrame, hot: float = HOT, least_days: int = LEAST_DAYS) -> DataFrame:
    """Runs of at least ``least_days`` successive hot days, from one row per station and day.

    ``days`` has the columns of :func:`daily_highs`. A day without a row, or with a NULL in it, ends
    a run. Returns ``station_id``, ``first_day``, ``last_day``, ``days`` and ``peak``, the highest temperature.
    """
    place = F.row_number().over(Window.partitionBy("station_id").orderBy("day"))
    # Successive days keep the same distance to their place among the hot days.
    run: Column = F.date_sub("day", place).alias("run")
    runs = days.where(F.col("highest") >= hot).select("station_id", "day", "highest", run)
    found = runs.groupBy("station_id", "run").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("*").alias("days"),
        F.max("highest").alias("peak"),
    )
    return found.where(F.col("days") >= least_days).drop("run")
