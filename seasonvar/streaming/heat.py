"""Heat waves kept up to date while readings arrive, in any order.

The stream keeps the latest version of every reading of a station's year as state. When a late or
corrected reading changes the highest temperature of a day, the day's new value is appended to a
table. Heat waves follow from the newest value of each day, so each batch may lengthen, join, split or
remove waves reported before.

A batch repeated after a failure appends the same values again, which changes nothing. State grows with the
readings; for large ones set Spark's RocksDB state store in the session.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from seasonvar.functions.casts import to_calendar_date, to_plain_double
from seasonvar.operators.runs import heat_waves

_VERSIONS = "times array<string>, arrivals array<long>, days array<int>, temperatures array<double>"
_HIGHS = "station_id string, year int, day int, highest double"

Reading = tuple[int, int, float | None]
"""Arrival number, day of the year and temperature of a reading's latest version."""


def _highs(readings: dict[str, Reading]) -> dict[int, float]:
    found: dict[int, float] = {}
    for _, day, temperature in readings.values():
        if temperature is not None:
            found[day] = max(temperature, found.get(day, temperature))
    return found


def changed_days(
    key: tuple[str, int], batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Take in readings of a station's year and return its days with a new highest temperature.

    A day left without temperatures has NULL.
    """
    readings: dict[str, Reading] = {}
    if state.exists:
        times, *versions = state.get
        readings = {time: version for time, *version in zip(times, *versions, strict=True)}
    before = _highs(readings)
    for rows in batches:
        columns = (rows[name].tolist() for name in ("obs_time", "arrival_no", "day", "temperature"))
        for time, arrival, day, temperature in zip(*columns, strict=True):
            if time not in readings or arrival > readings[time][0]:
                readings[time] = arrival, day, None if pd.isna(temperature) else temperature
    state.update((list(readings), *(list(column) for column in zip(*readings.values(), strict=True))))
    after = _highs(readings)
    changed = [day for day in sorted(before.keys() | after.keys()) if before.get(day) != after.get(day)]
    rows = [(*key, day, after.get(day)) for day in changed]
    if rows:
        yield pd.DataFrame(rows, columns=["station_id", "year", "day", "highest"])


def start_daily_highs(
    readings: DataFrame, highs_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream that keeps each station's daily highs in ``highs_dir``.

    ``readings`` is a stream with ``station_id``, ``obs_time``, ``arrival_no`` and ``temperature``. Versions of a reading share
    station and time as exact text; the one with the highest ``arrival_no`` counts, in whatever order
    they come. With ``available_now`` the query takes in what is there and stops; started again with the same
    folders, it goes on where it stopped.
    """
    date = to_calendar_date("obs_time")
    typed = readings.select(
        "station_id",
        F.year(date).alias("year"),
        F.dayofyear(date).alias("day"),
        "obs_time",
        "arrival_no",
        to_plain_double("temperature").alias("temperature"),
    )
    # A reading without a date never gets one in a later version: the time text is the same.
    changed = (
        typed.where("year is not null")
        .groupBy("station_id", "year")
        .applyInPandasWithState(changed_days, _HIGHS, _VERSIONS, "update", GroupStateTimeout.NoTimeout)
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        day = F.date_add(F.make_date("year", F.lit(1), F.lit(1)), F.col("day") - 1).alias("day")
        rows = batch.select("station_id", day, "highest", F.lit(batch_id).cast("long").alias("batch"))
        rows.write.mode("append").parquet(highs_dir)

    writer = changed.writeStream.foreachBatch(append).outputMode("update")
    writer = writer.option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def latest_highs(spark: SparkSession, highs_dir: str) -> DataFrame:
    """The newest highest temperature of each station and day, where there is one."""
    latest = F.max(F.struct("batch", "highest"))["highest"].alias("highest")
    rows = spark.read.parquet(highs_dir).groupBy("station_id", "day").agg(latest)
    return rows.where("highest is not null")


def current_heat_waves(spark: SparkSession, highs_dir: str) -> DataFrame:
    """The heat waves (see :func:`seasonvar.operators.runs.heat_waves`) after all batches so far."""
    return heat_waves(latest_highs(spark, highs_dir))
