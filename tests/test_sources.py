"""Round trips through the sinks, the text-to-Parquet conversion and the work folder."""

import glob
import os

import pytest
from compare import same_rows
from conftest import data_dir

from seasonvar.functions import ColumnNameCollisionError
from seasonvar.sources import (
    csv_to_parquet,
    output_path,
    read_delimited,
    read_parquet,
    read_table,
    read_written,
    write_delimited,
    write_parquet,
    write_table,
)
from seasonvar.sources.tables import read_data_table

SCHEMA = "name string, month int, value double"
# Invented rows, including text with separators, quotes, padding and a NULL row.
ROWS = [
    ("plain", 1, 1.5),
    ("with, comma", 2, -0.25),
    ("with ; semicolon", 3, 1e-7),
    (' padded ', 4, 123456.789),
    ('say "hi"', 5, None),
    (None, None, 2.0),
]


def test_parquet_round_trip_is_uncompressed_and_replaces(spark, tmp_out):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = tmp_out + "/p"
    write_parquet(df.limit(1), path)
    write_parquet(df, path)
    back = read_parquet(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(ROWS, key=str)
    parts = glob.glob(os.path.join(path, "*.parquet"))
    assert parts and all(".snappy." not in p and ".zstd." not in p for p in parts)


def test_delimited_round_trip_keeps_text(spark, tmp_out):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = tmp_out + "/c"
    write_table(df, path, fmt="csv")
    back = read_written(spark, path, df.schema, fmt="csv")
    assert same_rows(back.toPandas(), df.toPandas()) is None
    with open(glob.glob(os.path.join(path, "part-*"))[0], encoding="utf-8") as fh:
        assert fh.readline().strip() == "name,month,value"


def test_delimited_read_is_all_text(spark, tmp_out):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = tmp_out + "/t"
    write_delimited(df, path, sep=";")
    back = read_delimited(spark, path)
    assert [f.dataType.simpleString() for f in back.schema.fields] == ["string"] * 3


def test_csv_to_parquet_sanitizes_and_keeps_text(spark, tmp_out):
    src = tmp_out + "/src"
    os.makedirs(src)
    with open(src + "/part-0.csv", "w", encoding="utf-8") as fh:
        fh.write("communes (name);Température;a=b\n")
        fh.write("Alpha;281.15;x\n")
        fh.write(';"";\n')
        fh.write("Beta;01;\n")
    out = csv_to_parquet(spark, src, tmp_out + "/dst")
    assert out.columns == ["communes__name_", "Température", "a_b"]
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [("Alpha", "281.15", "x"), (None, None, None), ("Beta", "01", None)], key=str
    )


def test_csv_to_parquet_rejects_colliding_names(spark, tmp_out):
    src = tmp_out + "/clash"
    os.makedirs(src)
    with open(src + "/part-0.csv", "w", encoding="utf-8") as fh:
        fh.write("a b;a(b\n1;2\n")
    with pytest.raises(ColumnNameCollisionError):
        csv_to_parquet(spark, src, tmp_out + "/never")


def test_read_table_formats(spark, tmp_out):
    towns = read_data_table(spark, data_dir("sf0.001"), "town_population")
    write_delimited(towns, tmp_out + "/towns", sep=";")
    assert read_table(spark, tmp_out + "/towns", "csv").count() == towns.count()
    with pytest.raises(ValueError):
        read_table(spark, tmp_out, "json")


def test_output_path_uses_the_session_work_folder(spark):
    assert output_path(spark, "job").endswith("/seasonvar/job")
    assert output_path(spark, "job", "/somewhere/else") == "/somewhere/else"


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, folder):
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder


class _Session:
    """A stand-in session that only answers the two questions the work folder asks."""

    def __init__(self, context_dir, conf_dir):
        self.sparkContext = _Context(context_dir)
        self.conf = _Conf(conf_dir)


def test_work_folder_comes_from_the_session():
    from seasonvar.sources.tables import WorkFolderMissingError, work_dir

    assert work_dir(_Session("file:/shared/app-1/", None)) == "file:/shared/app-1"
    assert work_dir(_Session(None, "/shared/checkpoints")) == "/shared/checkpoints"
    with pytest.raises(WorkFolderMissingError):
        work_dir(_Session(None, None))
