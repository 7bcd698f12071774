"""K-means: planted groups are recovered, labels are nearest centres, degenerate inputs."""

import pytest
from pyspark.sql import functions as F

from seasonvar.operators import (
    FittedClusters,
    NoFeatureRowsError,
    NullFeatureError,
    cluster_centres,
    fit_kmeans,
    fit_layout,
    fitted_centres,
)
from seasonvar.operators.clustering import FIT_PARTITION_ROWS, fit_partitions
from seasonvar.plans import cluster_features
from seasonvar.plans.clusters import fitted_clusters

KEYS = ("Communes", "month")


def planted(spark):
    """Ten invented groups of 20 points, far apart, with a little spread inside each group."""
    rows = []
    for i in range(200):
        truth, j = i % 10, i // 10
        rows.append((
            f"town{i:03d}", 1 + i % 12, truth,
            100.0 * truth + 0.1 * (j % 3),
            100.0 * (truth % 3) + 0.1 * (j % 5),
            100.0 * (truth % 2) + 0.1 * (j % 7),
        ))
    return spark.createDataFrame(
        rows,
        "Communes string, month int, truth int, std_avg_temp double, std_min_temp double, std_max_temp double",
    )


def test_planted_groups_are_recovered(spark, tmp_out):
    df = planted(spark)
    result = cluster_features(spark, df.drop("truth"), tmp_out + "/planted")
    labelled = result.rows.join(df.select("Communes", "month", "truth"), list(KEYS))
    pairs = labelled.select("truth", "prediction").distinct().collect()
    # One-to-one: ten distinct pairs, each truth and each label used once.
    assert len(pairs) == 10
    assert len({p.truth for p in pairs}) == 10
    assert len({p.prediction for p in pairs}) == 10
    assert result.rows.count() == 200


def test_labels_are_nearest_centres_and_centres_are_means(spark, tmp_out):
    df = planted(spark).drop("truth")
    result = cluster_features(spark, df, tmp_out + "/nearest")
    flags = result.rows.select(result.fitted.is_nearest(F.col("prediction")).alias("ok"))
    assert flags.where(~F.col("ok")).count() == 0
    centres = cluster_centres(spark, result.fitted, result.rows).collect()
    assert sum(c.size for c in centres) == 200
    means = {
        r.prediction: r
        for r in result.rows.groupBy("prediction").agg(
            F.avg("std_avg_temp").alias("a"), F.avg("std_min_temp").alias("b"), F.avg("std_max_temp").alias("c")
        ).collect()
    }
    for c in centres:
        m = means[c.prediction]
        for got, want in ((c.center_avg, m.a), (c.center_min, m.b), (c.center_max, m.c)):
            assert abs(got - want) <= 1e-3 * max(1.0, abs(want))


def test_labels_follow_sorted_centres(spark, tmp_out):
    result = cluster_features(spark, planted(spark).drop("truth"), tmp_out + "/sorted")
    assert result.fitted.centres == sorted(result.fitted.centres)


def test_fit_is_repeatable(spark, tmp_out):
    df = planted(spark).drop("truth")
    a = cluster_features(spark, df, tmp_out + "/a").rows
    b = cluster_features(spark, df, tmp_out + "/b").rows
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_fewer_distinct_points_than_k(spark, tmp_out):
    rows = [(f"t{i}", 1, float(i % 3), 0.0, 0.0) for i in range(30)]
    df = spark.createDataFrame(rows, "Communes string, month int, std_avg_temp double, std_min_temp double, std_max_temp double")
    result = cluster_features(spark, df, tmp_out + "/few")
    labels = {r.prediction for r in result.rows.collect()}
    assert len(labels) <= 3
    assert all(0 <= x < 10 for x in labels)


def test_null_and_empty_inputs(spark, tmp_out):
    schema = "Communes string, month int, std_avg_temp double, std_min_temp double, std_max_temp double"
    df = spark.createDataFrame([("a", 1, 1.0, None, 2.0), ("b", 1, 1.0, 2.0, 3.0)], schema)
    with pytest.raises(NullFeatureError):
        cluster_features(spark, df, tmp_out + "/null")
    skipped = cluster_features(spark, df, tmp_out + "/skip", on_invalid="skip").rows.collect()
    assert [r.Communes for r in skipped] == ["b"]
    empty = spark.createDataFrame([], schema)
    with pytest.raises(NoFeatureRowsError):
        cluster_features(spark, empty, tmp_out + "/empty", on_invalid="skip")


def test_fit_layout_is_hash_partitioned(spark):
    laid = fit_layout(planted(spark), KEYS, partitions=4)
    assert laid.rdd.getNumPartitions() == 4
    fitted = fit_kmeans(laid, k=10)
    assert len(fitted.centres) == 10


@pytest.mark.parametrize("level", [None, "MEMORY_ONLY", "DISK_ONLY", "MEMORY_AND_DISK_DESER"])
def test_cache_level_does_not_change_the_result(spark, tmp_out, level):
    df = planted(spark).drop("truth")
    base = cluster_features(spark, df, tmp_out + "/base").rows
    other = cluster_features(spark, df, tmp_out + f"/{level}", persistence=level).rows
    assert sorted(map(tuple, base.collect())) == sorted(map(tuple, other.collect()))


def test_saved_fit_labels_rows_as_before(spark, tmp_out):
    df = planted(spark).drop("truth")
    result = cluster_features(spark, df, tmp_out + "/labelled")
    result.fitted.save(tmp_out + "/model")
    loaded = FittedClusters.load(tmp_out + "/model")
    assert loaded.centres == result.fitted.centres
    again = loaded.transform(df, keep=["Communes", "month"])
    before = result.rows.select("Communes", "month", "prediction")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, before.collect()))


def test_ansi_mode_does_not_change_the_result(spark, tmp_out):
    df = planted(spark).drop("truth")
    base = sorted(map(tuple, cluster_features(spark, df, tmp_out + "/ansi").rows.collect()))
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        legacy = sorted(map(tuple, cluster_features(spark, df, tmp_out + "/legacy").rows.collect()))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert legacy == base


def test_centres_of_the_fit_need_no_labelled_rows(spark):
    df = planted(spark).drop("truth")
    with fitted_clusters(df) as (rows, fitted):
        known = fitted_centres(spark, fitted)
        counted = cluster_centres(spark, fitted, fitted.transform(rows, KEYS))
        assert sorted(map(tuple, known.collect())) == sorted(map(tuple, counted.collect()))
    assert known.schema.names == counted.schema.names


def test_partitions_of_a_fit_grow_with_its_rows():
    assert fit_partitions(1) == fit_partitions(4 * FIT_PARTITION_ROWS) == 4
    assert fit_partitions(100 * FIT_PARTITION_ROWS + 1) == 101
