"""The whole clustering job end to end, in both formats, on invented multi-year inputs."""

import glob
import os

import pytest
from compare import same_rows

from seasonvar.functions import sanitize_columns
from seasonvar.operators import NullFeatureError, complete_rows
from seasonvar.plans import run_variability_job, variability_features
from seasonvar.sources import read_delimited, write_delimited, write_parquet

EXPORT = ["ID station", "Date", "communes (name)", "communes (code)", "Température"]
OUTPUT_HEADER = "Communes,month,std_avg_temp,std_min_temp,std_max_temp,prediction"


def invented_inputs(spark, with_single_year_town=False):
    """Invented readings: six towns over three years, two readings a month, plus odd rows."""
    rows = []
    for t in range(6):
        for year in (2018, 2019, 2020):
            for month in (1, 7):
                for day, hour in ((3, "03"), (17, "15")):
                    temp = 270 + 10 * (month == 7) + t * 1.5 + (year - 2018) * (t % 3) + day / 10
                    rows.append((f"{t}000001", f"{year}-{month:02d}-{day:02d}T{hour}:00:00+01:00",
                                 f"Town {t}", f"0{t + 1}001", f"{temp:.2f}"))
    rows.append(("9000001", "2019-01-05T03:00:00+01:00", None, "01001", "300.00"))
    rows.append(("9000002", "31/01/2019 03:00", "Town 0", "01001", "mq"))
    if with_single_year_town:
        rows.append(("9000003", "2019-03-05T03:00:00+01:00", "Lonely", "07001", "280.00"))
    readings = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in EXPORT))
    towns = spark.createDataFrame(
        [(f"{t + 1}001", str(1000 + 500 * t)) for t in range(7)], "CODGEO string, Population string"
    )
    return readings, towns


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_job_writes_its_format_and_replaces_on_rerun(spark, tmp_out, fmt):
    readings, towns = invented_inputs(spark)
    if fmt == "csv":
        write_delimited(readings, tmp_out + "/meteo", sep=";")
        write_delimited(towns, tmp_out + "/insee", sep=";")
    else:
        write_parquet(sanitize_columns(readings), tmp_out + "/meteo")
        write_parquet(towns, tmp_out + "/insee")
    out = tmp_out + "/result"
    # The unreadable date forms its own group with one value, so its deviations are NULL.
    first = run_variability_job(spark, tmp_out + "/meteo", tmp_out + "/insee", out, fmt=fmt, k=3, on_invalid="skip")
    expected = complete_rows(variability_features(readings, towns)).toPandas()
    got = first.rows.toPandas()
    assert same_rows(got.drop(columns="prediction"), expected) is None
    assert set(got["prediction"]) <= {0, 1, 2}
    if fmt == "csv":
        part = sorted(glob.glob(os.path.join(out, "part-*")))[0]
        with open(part, encoding="utf-8") as fh:
            assert fh.readline().strip() == OUTPUT_HEADER
        back = read_delimited(spark, out, sep=",")
        assert back.count() == len(got)
    else:
        assert all(".snappy." not in p for p in glob.glob(os.path.join(out, "*.parquet")))
    second = run_variability_job(spark, tmp_out + "/meteo", tmp_out + "/insee", out, fmt=fmt, k=3, on_invalid="skip")
    assert second.rows.count() == len(got)


def test_job_fails_before_writing_on_a_null_feature(spark, tmp_out):
    readings, towns = invented_inputs(spark, with_single_year_town=True)
    write_delimited(readings, tmp_out + "/meteo", sep=";")
    write_delimited(towns, tmp_out + "/insee", sep=";")
    with pytest.raises(NullFeatureError):
        run_variability_job(spark, tmp_out + "/meteo", tmp_out + "/insee", tmp_out + "/never", fmt="csv")
    assert not os.path.exists(tmp_out + "/never")
    skipped = run_variability_job(
        spark, tmp_out + "/meteo", tmp_out + "/insee", tmp_out + "/skip", fmt="csv", on_invalid="skip"
    ).rows
    assert skipped.where("Communes = 'Lonely'").count() == 0
    assert skipped.count() == 12


def test_job_clusters_by_the_chosen_entity(spark, tmp_out):
    readings, towns = invented_inputs(spark)
    write_delimited(readings, tmp_out + "/meteo", sep=";")
    write_delimited(towns, tmp_out + "/insee", sep=";")
    result = run_variability_job(
        spark, tmp_out + "/meteo", tmp_out + "/insee", tmp_out + "/by_code", fmt="csv",
        on_invalid="skip", k=3, entity=("CodePostal",),
    )
    assert result.rows.columns == ["CodePostal", "month", "std_avg_temp", "std_min_temp", "std_max_temp", "prediction"]
    assert result.rows.count() == 12


def test_job_rejects_an_unknown_null_policy(spark, tmp_out):
    readings, towns = invented_inputs(spark)
    with pytest.raises(ValueError):
        run_variability_job(spark, tmp_out, tmp_out, tmp_out + "/x", on_invalid="keep")
