"""Seasonal temperature-variability analytics on Spark.

Reads raw readings and a town reference table (Parquet or ``;``-separated text), types them,
keeps the readings of large towns, measures how much each calendar month's temperature varies
from year to year, and groups town-months with k-means. Every step is a DataFrame-to-DataFrame
function; the caller owns the session.
"""

from seasonvar.plans import (
    ClusteringResult,
    cluster_features,
    run_variability_job,
    variability_clusters,
    variability_features,
)

__version__ = "0.1.0"

__all__ = [
    "ClusteringResult",
    "cluster_features",
    "run_variability_job",
    "variability_clusters",
    "variability_features",
]
