"""Where the job's inputs live and where its results go.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``. Results and
intermediate tables go to a work folder on shared storage: the caller's choice, or else the
folder the session names in ``spark.checkpoint.dir``, so every executor can read what another
wrote and a lost executor never takes a result with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of a data folder.
READINGS = "weather_obs"
DELIVERIES = "weather_deliveries"
READING_LINES = "weather_csv_lines"
TOWNS = "town_population"


def table_path(data_dir: str, table: str) -> str:
    """Path of one table of a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_data_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, table))


class WorkFolderMissingError(RuntimeError):
    """No output folder was given and the session names no checkpoint folder."""


def work_dir(spark: SparkSession) -> str:
    """The shared folder for this application's results and intermediate tables.

    It is the application's checkpoint folder, which Spark derives from
    ``spark.checkpoint.dir``. The session is read, never changed.
    """
    folder = None
    try:
        folder = spark.sparkContext.getCheckpointDir()
    except Exception:
        folder = None
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise WorkFolderMissingError(
            "pass an output path, or name a shared folder in spark.checkpoint.dir"
        )
    return folder.rstrip("/")


def output_path(spark: SparkSession, job: str, output: str | None = None) -> str:
    """The folder a job writes its result to: ``output`` if given, else one under the work folder."""
    if output:
        return output
    return f"{work_dir(spark)}/seasonvar/{job}"
