"""Sources and sinks: delimited text and Parquet, the table catalog and the work folder."""

from seasonvar.sources.files import (
    csv_to_parquet,
    read_delimited,
    read_parquet,
    read_table,
    read_written,
    write_delimited,
    write_parquet,
    write_table,
)
from seasonvar.sources.tables import (
    READING_LINES,
    READINGS,
    TOWNS,
    WorkFolderMissingError,
    output_path,
    read_data_table,
    table_path,
    work_dir,
)

__all__ = [
    "READINGS",
    "READING_LINES",
    "TOWNS",
    "WorkFolderMissingError",
    "csv_to_parquet",
    "output_path",
    "read_data_table",
    "read_delimited",
    "read_parquet",
    "read_table",
    "read_written",
    "table_path",
    "work_dir",
    "write_delimited",
    "write_parquet",
    "write_table",
]
