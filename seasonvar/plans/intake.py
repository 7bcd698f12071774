"""Load a delivered text file of readings into typed storage, and set unreadable lines aside."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonvar.operators.cleaning import EXPORT_HEADER, clean_observations
from seasonvar.sources.files import INPUT_SEPARATOR

READINGS_FOLDER, UNREADABLE_FOLDER = "readings", "unreadable"

_FLAGS = ("bad_date", "bad_temperature")


def typed_lines(lines: DataFrame) -> DataFrame:
    """Type the data lines of a ``;`` text file.

    ``lines`` holds ``line_no`` and ``line``; line 0 is the header. Returns the columns of
    :func:`clean_observations`, ``line_no``, ``line``, ``bad_date`` and ``bad_temperature``. A field is bad if it holds
    text that its rule can't read; an empty or missing one isn't.
    """
    # The header is a single line.
    header = lines.where("line_no = 0").select("line").first()
    if header is None:
        raise ValueError("the delivery has no header line")
    names = [name.strip('"').replace("`", "``") for name in header["line"].split(INPUT_SEPARATOR)]
    fields = F.from_csv("line", ", ".join(f"`{name}` string" for name in names), {"sep": INPUT_SEPARATOR})
    rows = lines.where("line_no > 0").select("line_no", "line", fields.alias("fields"))
    rows = rows.select("fields.*", "line_no", "line")
    given = [F.col(f"`{name}`").isNotNull() for name in (EXPORT_HEADER.date, EXPORT_HEADER.measure)]
    rows = rows.withColumns(dict(zip(_FLAGS, given, strict=True)))
    typed = clean_observations(rows, EXPORT_HEADER, keep=("line_no", "line", *_FLAGS))

    def unread(flag: str, value: str) -> Column:
        return F.col(flag) & F.col(value).isNull()

    return typed.withColumns(
        {flag: unread(flag, value) for flag, value in zip(_FLAGS, ("Date", "Temperature"), strict=True)}
    )


def _append_new(rows: DataFrame, path: str, delivery: str, partitions: tuple[str, ...] = ()) -> None:
    """Append the lines of a delivery that aren't stored in ``path`` yet."""
    rows = rows.withColumn("delivery", F.lit(delivery))
    try:
        stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
        stored = stored.where(F.col("delivery") == delivery).select("line_no")
        rows = rows.join(stored, "line_no", "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    if partitions:
        # One file for each partition, more for large ones.
        rows = rows.hint("rebalance", *map(F.col, partitions))
    rows.write.partitionBy(*partitions).mode("append").parquet(path)


def load_delivery(lines: DataFrame, folder: str, delivery: str) -> DataFrame:
    """Store the lines of a delivered file (see :func:`typed_lines`) and return the unreadable ones.

    Lines with a bad field go to ``unreadable`` under ``folder``, as delivered. All others, also those without a date, go
    to ``readings``, typed, in one partition per year and month. Both keep the line number and the name of
    the ``delivery``: loading it again adds only lines that are missing, as after a failure. Nothing stored
    is replaced or removed.
    """
    typed = typed_lines(lines)
    is_bad = F.col(_FLAGS[0]) | F.col(_FLAGS[1])
    good = typed.where(~is_bad).drop("line", *_FLAGS)
    _append_new(good, f"{folder}/{READINGS_FOLDER}", delivery, ("year", "month"))
    bad = typed.where(is_bad).select("line_no", "line", *_FLAGS)
    unreadable = f"{folder}/{UNREADABLE_FOLDER}"
    _append_new(bad, unreadable, delivery)
    stored = lines.sparkSession.read.schema(f"{_ddl(bad)}, delivery string").parquet(unreadable)
    return stored.where(F.col("delivery") == delivery).drop("delivery")


def _ddl(rows: DataFrame) -> str:
    return ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in rows.schema)
