"""End-to-end jobs: the variability features, the clustering job and the ready-made queries."""

from seasonvar.plans.clusters import (
    ClusteringResult,
    cluster_features,
    run_variability_job,
    variability_clusters,
)
from seasonvar.plans.features import (
    POPULATION_THRESHOLD,
    large_town_monthly_stats,
    named_readings,
    variability_features,
)

__all__ = [
    "POPULATION_THRESHOLD",
    "ClusteringResult",
    "cluster_features",
    "large_town_monthly_stats",
    "named_readings",
    "run_variability_job",
    "variability_clusters",
    "variability_features",
]
