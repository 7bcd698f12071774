"""The whole clustering job: features, cache, k-means, write.

The feature table is small next to the readings (one row per town and calendar month), but it
is read several times: once for the NULL check, once per k-means pass and once for the write.
It is therefore cached, laid out for a repeatable fit, and released only after the result is
written, because prediction is lazy and would otherwise rebuild everything during the write.
The function returns the written result read back, so the caller holds no cached lineage.
:func:`fitted_clusters` fits without writing anything.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from seasonvar.operators.clustering import (
    ON_INVALID,
    FittedClusters,
    complete_rows,
    fit_kmeans,
    fit_layout,
    fit_partitions,
    require_clusterable,
)
from seasonvar.operators.persist import persist
from seasonvar.operators.stats import DEFAULT_ENTITY, FEATURE_COLUMNS
from seasonvar.plans.features import variability_features
from seasonvar.sources.files import read_table, read_written, write_table

CLUSTER_KEYS = ("Communes", "month")
DEFAULT_PERSISTENCE = "MEMORY_AND_DISK"


@dataclass
class ClusteringResult:
    """The written labelled rows (read back), the fitted model and where the rows are."""

    rows: DataFrame
    fitted: FittedClusters
    path: str


def _check_on_invalid(on_invalid: str) -> None:
    if on_invalid not in ON_INVALID:
        raise ValueError(f"unknown on_invalid {on_invalid!r}; expected one of {ON_INVALID}")


@contextmanager
def fitted_clusters(
    features: DataFrame,
    *,
    keys: Sequence[str] = CLUSTER_KEYS,
    columns: Sequence[str] = FEATURE_COLUMNS,
    on_invalid: str = "error",
    persistence: str | None = DEFAULT_PERSISTENCE,
    **kmeans_options,
) -> Iterator[tuple[DataFrame, FittedClusters]]:
    """The feature rows that can be labelled and the clusters fitted to their ``columns``.

    The rows stay cached until the ``with`` block ends. ``kmeans_options`` go to
    :func:`seasonvar.operators.clustering.fit_kmeans`.
    """
    _check_on_invalid(on_invalid)
    skip = on_invalid == "skip"
    cached = persist(complete_rows(features, columns) if skip else features, persistence)
    try:
        rows = require_clusterable(cached, columns, allow_null=skip)
        laid = fit_layout(cached, keys, fit_partitions(rows))
        yield cached, fit_kmeans(laid, columns, on_invalid=on_invalid, **kmeans_options)
    finally:
        if persistence:
            cached.unpersist()


def cluster_features(
    spark: SparkSession,
    features: DataFrame,
    output: str,
    *,
    keys: Sequence[str] = CLUSTER_KEYS,
    fmt: str = "parquet",
    on_invalid: str = "error",
    persistence: str | None = DEFAULT_PERSISTENCE,
    k: int = 10,
    max_iter: int = 100,
    init_steps: int = 10,
    seed: int = 1,
) -> ClusteringResult:
    """Label each feature row with its k-means cluster and write the rows to ``output``.

    With ``on_invalid='error'`` a NULL deviation fails the job before anything is written;
    with ``'skip'`` such rows are left out. An empty input fails either way. The result,
    ``*keys, std_avg_temp, std_min_temp, std_max_temp, prediction``, replaces whatever
    ``output`` held, as uncompressed Parquet or ``,``-separated text with a header.
    """
    with fitted_clusters(
        features,
        keys=keys,
        on_invalid=on_invalid,
        persistence=persistence,
        k=k,
        max_iter=max_iter,
        init_steps=init_steps,
        seed=seed,
    ) as (rows, fitted):
        labelled = fitted.transform(rows, keep=[*keys, *FEATURE_COLUMNS])
        schema = labelled.schema
        write_table(labelled, output, fmt)
    return ClusteringResult(read_written(spark, output, schema, fmt), fitted, output)


def variability_clusters(
    spark: SparkSession,
    readings_raw: DataFrame,
    towns_raw: DataFrame,
    output: str,
    *,
    fmt: str = "parquet",
    on_invalid: str = "error",
    persistence: str | None = DEFAULT_PERSISTENCE,
    k: int = 10,
    **feature_options,
) -> ClusteringResult:
    """Group town-months with similar year-over-year variability and write the labelled rows.

    ``feature_options`` go to :func:`variability_features`; the clustered unit is one
    (entity, month) row, so the keys follow the chosen entity.
    """
    _check_on_invalid(on_invalid)
    features = variability_features(readings_raw, towns_raw, **feature_options)
    keys = (*feature_options.get("entity", DEFAULT_ENTITY), "month")
    return cluster_features(
        spark,
        features,
        output,
        keys=keys,
        fmt=fmt,
        on_invalid=on_invalid,
        persistence=persistence,
        k=k,
    )


def run_variability_job(
    spark: SparkSession,
    readings_path: str,
    towns_path: str,
    output: str,
    fmt: str = "parquet",
    **options,
) -> ClusteringResult:
    """Read both inputs in ``fmt`` (``parquet`` or ``;``-separated ``csv``), cluster, and write
    the result in the same format."""
    _check_on_invalid(options.get("on_invalid", "error"))
    readings = read_table(spark, readings_path, fmt)
    towns = read_table(spark, towns_path, fmt)
    return variability_clusters(spark, readings, towns, output, fmt=fmt, **options)
