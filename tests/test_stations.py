"""Features per station, latest versions of readings, and refused broadcasts, by hand."""

import pytest

from seasonvar.operators import choose_strategy
from seasonvar.operators.cleaning import latest_versions
from seasonvar.plans.features import variability_features

READING = "station_id string, obs_time string, town_name string, town_code string, temperature string"


def test_stations_of_one_town_stay_apart(spark):
    rows = [("s1", f"{year}-01-05", "Aix", "01001", str(t)) for year, t in ((2010, 280), (2011, 284))]
    rows += [("s2", f"{year}-01-05", "Aix", "01001", "290") for year in (2010, 2011)]
    rows += [("s3", "2010-01-05", "Aix", "01001", "290"), ("s4", "2010-01-05", None, "01001", "290")]
    towns = spark.createDataFrame([("01001", "5000")], "CODGEO string, Population string")
    found = variability_features(spark.createDataFrame(rows, READING), towns, entity=("station_id",))
    deviations = {row["station_id"]: row["std_avg_temp"] for row in found.collect()}
    assert deviations == {"s1": pytest.approx(8**0.5), "s2": 0.0, "s3": None}


def test_only_the_latest_version_of_a_reading_stays(spark):
    rows = [("s1", "2010-01-05", "Aix", "01001", t, n) for n, t in enumerate(["280", "281", None])]
    rows += [("s1", "2010-01-05 ", "Aix", "01001", "285", 9)]
    table = spark.createDataFrame(rows, f"{READING}, arrival_no long")
    found = latest_versions(table)
    assert found.columns == table.columns
    assert sorted((r["arrival_no"], r["temperature"]) for r in found.collect()) == [(2, None), (9, "285")]


def test_a_forced_broadcast_is_size_checked(spark):
    towns = spark.range(11)
    assert choose_strategy(towns, "broadcast", max_rows=11) == "broadcast"
    with pytest.raises(ValueError, match="more than 10 rows"):
        choose_strategy(towns, "broadcast", max_rows=10)
    assert choose_strategy(towns, "auto", max_rows=10) == "sort_merge"
