"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonvar.sources.tables import work_dir


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the session's checkpoint folder (``spark.checkpoint.dir``).

    Fails if the session names none: executors can't read what others write to their own disks.
    """
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows, computed once and written to shared storage, so a lost executor loses none."""
    path = work_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def row_key(id_col: str, text_col: str) -> Column:
    """Tells rows apart that share an id but not the text. Equal rows have equal keys."""
    return F.xxhash64(F.col(id_col), F.col(text_col))
