"""Typed projections and filters for the raw readings and the town table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonvar.functions.casts import (
    calendar_month,
    calendar_year,
    to_calendar_date,
    to_int_truncated,
    to_plain_double,
)
from seasonvar.functions.names import safe_name, sanitize_columns


@dataclass(frozen=True)
class ReadingColumns:
    """Names of the four raw columns the job uses in a delivery of readings."""

    date: str
    name: str
    code: str
    measure: str

    def present_in(self, columns: list[str]) -> bool:
        return {self.date, self.name, self.code, self.measure} <= set(columns)


# The readings table as stored: lower-case names.
READINGS_TABLE = ReadingColumns("obs_time", "town_name", "town_code", "temperature")
# The export header as delivered in the text files.
EXPORT_HEADER = ReadingColumns("Date", "communes (name)", "communes (code)", "Température")
# The export header after sanitizing, as stored by the text-to-Parquet conversion.
EXPORT_SAFE = ReadingColumns(*(safe_name(n) for n in (
    EXPORT_HEADER.date, EXPORT_HEADER.name, EXPORT_HEADER.code, EXPORT_HEADER.measure)))

MEASURE_TYPES = ("int", "double")
CODE_MATCHES = ("int", "text")

# Output schema of clean_observations, in order.
OBSERVATION_COLUMNS = ("Date", "Communes", "CodePostal", "Temperature", "year", "month")


def _resolve(df: DataFrame, columns: ReadingColumns | None) -> tuple[DataFrame, ReadingColumns]:
    if columns is not None:
        return df, columns
    if READINGS_TABLE.present_in(df.columns):
        return df, READINGS_TABLE
    if EXPORT_HEADER.present_in(df.columns):
        return df, EXPORT_HEADER
    safe = sanitize_columns(df)
    if EXPORT_SAFE.present_in(safe.columns):
        return safe, EXPORT_SAFE
    raise ValueError(f"no known reading columns among {df.columns!r}")


def measure_expr(text_column: str, measure: str = "int") -> Column:
    """The typed measure: a truncated whole number (``int``) or the written decimal (``double``)."""
    if measure == "int":
        return to_int_truncated(text_column)
    if measure == "double":
        return to_plain_double(text_column)
    raise ValueError(f"unknown measure type {measure!r}; expected one of {MEASURE_TYPES}")


def clean_observations(
    readings: DataFrame,
    columns: ReadingColumns | None = None,
    measure: str = "int",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Type the raw readings.

    Returns ``Date date, Communes string, CodePostal string, Temperature int, year int,
    month int``: the reading's calendar date, its town name and code text unchanged, the
    temperature by the integer rule (or as a double with ``measure='double'``), and the date's
    calendar year and month. One row per input row; nothing is filtered. ``columns`` names the
    raw columns; by default the stored table names or either spelling of the export header.
    ``keep`` names raw columns that are passed on unchanged, after the others.
    """
    df, cols = _resolve(readings, columns)
    date = to_calendar_date(cols.date)
    return df.select(
        date.alias("Date"),
        F.col(cols.name).cast("string").alias("Communes"),
        F.col(cols.code).cast("string").alias("CodePostal"),
        measure_expr(cols.measure, measure).alias("Temperature"),
        calendar_year(date).alias("year"),
        calendar_month(date).alias("month"),
        *keep,
    )


def latest_versions(
    readings: DataFrame,
    reading: Sequence[str] = ("station_id", "obs_time"),
    order: str = "arrival_no",
) -> DataFrame:
    """Keep the last version of each reading, the one with the highest ``order``.

    Deliveries repeat and correct readings. Versions of a reading share the ``reading`` columns as
    exact text. A maximum per reading is combined before the shuffle, so repeats travel once.
    """
    rest = [name for name in readings.columns if name not in (*reading, order)]
    latest = readings.groupBy(*reading).agg(F.max(F.struct(order, *rest)).alias("latest"))
    return latest.select(*reading, "latest.*").select(*readings.columns)


def clean_dimension(
    towns: DataFrame,
    code_column: str = "CODGEO",
    population_column: str = "Population",
    code_match: str = "int",
) -> DataFrame:
    """Type the town table as ``CodePostal, Population int``; repeats kept, nothing filtered.

    With ``code_match='int'`` the code goes through the integer rule, so ``'01001'`` and
    ``'1001'`` are the same town and ``'2A004'`` is NULL. With ``'text'`` it stays as written.
    """
    if code_match == "int":
        code = to_int_truncated(code_column)
    elif code_match == "text":
        code = F.col(code_column).cast("string")
    else:
        raise ValueError(f"unknown code match {code_match!r}; expected one of {CODE_MATCHES}")
    return towns.select(
        code.alias("CodePostal"),
        to_int_truncated(population_column).alias("Population"),
    )


def filter_named(readings: DataFrame, name_column: str = "Communes") -> DataFrame:
    """Keep readings with a town name; no other column is tested."""
    return readings.where(F.col(name_column).isNotNull())


def filter_min_population(
    rows: DataFrame, threshold: int = 1000, population_column: str = "Population"
) -> DataFrame:
    """Keep rows whose population is at least ``threshold``; NULL populations drop out."""
    return rows.where(F.col(population_column) >= F.lit(threshold))
