"""Reading and writing the job's tables as delimited text or Parquet.

Raw deliveries are ``;``-separated text with a header line, and every column is read as text:
typing is the cleaning step's job, so no schema is inferred (inference would cost a full extra
pass over the data). Results are written ``,``-separated, or as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seasonvar.functions.names import sanitize_columns

INPUT_SEPARATOR = ";"
OUTPUT_SEPARATOR = ","
FORMATS = ("parquet", "csv")


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str = INPUT_SEPARATOR,
    schema: StructType | None = None,
) -> DataFrame:
    """Read delimited text with a header line.

    Without a schema every column is a nullable string named as in the header. Empty fields,
    quoted or not, read as NULL; short lines are padded with NULL and extra fields are dropped.
    A folder of part files, each starting with the header, reads as one table.
    """
    reader = spark.read.option("header", True).option("sep", sep)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with its stored schema; projections and filters reach the scan."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a table stored as ``parquet`` or as ``;``-separated ``csv``."""
    if fmt == "parquet":
        return read_parquet(spark, path)
    if fmt == "csv":
        return read_delimited(spark, path)
    raise ValueError(f"unknown format {fmt!r}; expected one of {FORMATS}")


def write_parquet(df: DataFrame, path: str, compression: str = "uncompressed") -> None:
    """Write ``df`` as one Parquet dataset that replaces whatever ``path`` held.

    The write commits through Spark's output committer, so a job stopped half-way leaves no
    visible result and a rerun leaves only the new one.
    """
    df.write.mode("overwrite").option("compression", compression).parquet(path)


def write_delimited(df: DataFrame, path: str, sep: str = OUTPUT_SEPARATOR) -> None:
    """Write ``df`` as delimited text with a header line, replacing ``path``.

    White space at either end of a value is kept, so text reads back exactly as it was.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` as uncompressed Parquet or as ``,``-separated text, replacing ``path``."""
    if fmt == "parquet":
        write_parquet(df, path)
    elif fmt == "csv":
        write_delimited(df, path)
    else:
        raise ValueError(f"unknown format {fmt!r}; expected one of {FORMATS}")


def read_written(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read back a result written by :func:`write_table`, with the types it was written with."""
    if fmt == "parquet":
        return read_parquet(spark, path)
    return read_delimited(spark, path, sep=OUTPUT_SEPARATOR, schema=schema)


def csv_to_parquet(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Convert a ``;``-separated delivery to Parquet with safe column names.

    Values stay text. The conversion is one scan and one write with no shuffle; the returned
    DataFrame reads the written Parquet.
    """
    write_parquet(sanitize_columns(read_delimited(spark, input_path)), output_path)
    return read_parquet(spark, output_path)
