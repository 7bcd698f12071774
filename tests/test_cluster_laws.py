"""Laws of the clustering jobs on the stored tables, where labels cannot be compared exactly."""

import math
import os

import numpy as np
import pytest
from compare import duckdb_rows, same_rows
from conftest import data_dir

from seasonvar.operators import NullFeatureError
from seasonvar.plans import queries as q
from seasonvar.plans import reference_sql as sql
from seasonvar.plans.clusters import variability_clusters
from seasonvar.sources.tables import read_data_table

FOLDERS = [f for f in ("sf0.001", "odd", "sf0.01") if os.path.isdir(data_dir(f))]
POINT = ["std_avg_temp", "std_min_temp", "std_max_temp"]


def _check_labels(rows):
    labels = rows["prediction"].to_numpy()
    assert labels.min() >= 0 and labels.max() <= 9
    assert len(set(labels)) <= 10
    points = rows[POINT].to_numpy()
    distinct_points = len({tuple(p) for p in points})
    assert len(set(labels)) <= distinct_points
    centres = {lab: points[labels == lab].mean(axis=0) for lab in set(labels)}
    for p, lab in zip(points, labels):
        own = math.dist(p, centres[lab])
        nearest = min(math.dist(p, c) for c in centres.values())
        assert own <= nearest + 1e-3 * own + 1e-9


@pytest.mark.parametrize("folder", FOLDERS)
def test_clusters_skip_rows_and_laws(spark, folder):
    base = data_dir(folder)
    rows = q.variability_clusters_skip(spark, base).toPandas()
    expected = duckdb_rows(base, sql.COMPLETE_FEATURE_VECTORS_SQL)
    expected.columns = ["Communes", "month", *POINT]
    assert same_rows(rows[["Communes", "month", *POINT]], expected) is None
    _check_labels(rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_centres_laws_and_same_grouping(spark, folder):
    base = data_dir(folder)
    centres = q.variability_cluster_centres(spark, base).toPandas()
    rows = q.variability_clusters_skip(spark, base).toPandas()
    assert len(centres) <= 10
    assert centres["prediction"].is_unique
    assert centres["size"].sum() == len(rows)
    points = rows[POINT].to_numpy()
    for c in centres.itertuples():
        members = points[rows["prediction"].to_numpy() == c.prediction]
        assert len(members) == c.size
        mean = members.mean(axis=0)
        centre = np.array([c.center_avg, c.center_min, c.center_max])
        assert np.all(np.abs(centre - mean) <= 1e-3 * np.maximum(np.abs(mean), 1e-9) + 1e-9)


def test_clusters_fail_on_null_features(spark, tmp_path):
    readings, towns = (
        read_data_table(spark, data_dir("sf0.001"), table) for table in ("weather_obs", "town_population")
    )
    with pytest.raises(NullFeatureError):
        variability_clusters(spark, readings, towns, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_clusters_of_complete_features(spark):
    base = data_dir("sf0.001")
    rows = q.variability_clusters(spark, base).toPandas()
    deliveries = sql.VARIABILITY_FEATURES_SQL.replace("weather_obs", "weather_deliveries")
    expected = duckdb_rows(base, deliveries)
    assert same_rows(rows[["Communes", "month", *POINT]], expected) is None
    _check_labels(rows)


def test_predict_flags_every_row_nearest(spark):
    rows = q.kmeans_predict(spark, data_dir("sf0.001")).toPandas()
    assert rows["is_nearest"].all()
