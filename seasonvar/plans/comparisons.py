"""Further clusterings of the variability features: whole towns, other numbers of clusters, and
what a later delivery of readings changes."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonvar.operators.clustering import (
    complete_rows,
    fit_kmeans,
    fit_layout,
    fit_partitions,
    fitted_centres,
    require_clusterable,
)
from seasonvar.operators.persist import persist
from seasonvar.operators.stats import FEATURE_COLUMNS
from seasonvar.plans.clusters import CLUSTER_KEYS, DEFAULT_PERSISTENCE, fitted_clusters
from seasonvar.sources.files import read_written, write_table

MONTHS = range(1, 13)
PROFILE_COLUMNS = [f"{column}_{month}" for month in MONTHS for column in FEATURE_COLUMNS]

TOLERANCE = 1e-6
"""Centres that move less than this have settled."""


def town_profiles(features: DataFrame) -> DataFrame:
    """One row per town with the three deviations of each calendar month (``PROFILE_COLUMNS``).

    Towns that lack a deviation in any of the twelve months are left out.
    """
    points = [
        F.max(F.when(F.col("month") == month, F.col(column))).alias(f"{column}_{month}")
        for month in MONTHS
        for column in FEATURE_COLUMNS
    ]
    return complete_rows(features.groupBy("Communes").agg(*points), PROFILE_COLUMNS)


def town_clusters(spark: SparkSession, features: DataFrame, output: str, k: int = 10) -> DataFrame:
    """Group towns whose variability runs alike through the year: ``Communes`` and ``prediction``.

    The rows are written to ``output`` as uncompressed Parquet, replacing what it held, and read
    back. Without any town that has all twelve months the job fails and writes nothing.
    """
    with fitted_clusters(
        town_profiles(features), keys=["Communes"], columns=PROFILE_COLUMNS, k=k, tol=TOLERANCE
    ) as (towns, fitted):
        labelled = fitted.transform(towns, keep=["Communes"])
        schema = labelled.schema
        write_table(labelled, output, "parquet")
    return read_written(spark, output, schema, "parquet")


def compare_cluster_counts(
    spark: SparkSession, features: DataFrame, counts: Iterable[int] = range(2, 21)
) -> DataFrame:
    """Cluster the complete feature rows anew with each number of clusters ``k``.

    Returns the non-empty clusters of each ``k`` with their centre and size, and the ``cost`` of
    that ``k``: the sum of all squared distances to the nearest centre.
    """
    rows = persist(complete_rows(features), DEFAULT_PERSISTENCE)
    try:
        laid = fit_layout(rows, CLUSTER_KEYS, fit_partitions(require_clusterable(rows)))
        found = []
        for k in counts:
            fitted = fit_kmeans(laid, k=k, tol=TOLERANCE)
            centres = fitted_centres(spark, fitted)
            found.append(centres.select(F.lit(k).alias("k"), "*", F.lit(fitted.cost()).alias("cost")))
    finally:
        rows.unpersist()
    return reduce(DataFrame.union, found)


def membership_changes(old: DataFrame, new: DataFrame, k: int = 10) -> DataFrame:
    """Which town-months change their cluster when features are built from more readings.

    The clusters are fitted to the complete rows of ``old``, one result row each. A town-month whose
    ``new`` row is missing or lacks a deviation has no new label, and ``changed`` is NULL.
    """
    old = complete_rows(old)
    with fitted_clusters(old, k=k, tol=TOLERANCE) as (_, fitted):
        pass
    names = {c: c.removeprefix("std_").removesuffix("_temp") for c in FEATURE_COLUMNS}

    def named(rows: DataFrame, age: str) -> DataFrame:
        points = [F.col(c).alias(f"{age}_{name}") for c, name in names.items()]
        label = fitted.nearest().alias(f"{age}_prediction")
        return rows.select(*CLUSTER_KEYS, *points, label)

    both = named(old, "old").join(named(new, "new"), list(CLUSTER_KEYS), "left")
    points = [f"{age}_{name}" for age in ("old", "new") for name in names.values()]
    changed = (F.col("old_prediction") != F.col("new_prediction")).alias("changed")
    return both.select(*CLUSTER_KEYS, *points, "old_prediction", "new_prediction", changed)
