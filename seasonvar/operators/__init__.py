"""DataFrame-to-DataFrame operators of the variability jobs."""

from seasonvar.operators.cleaning import (
    EXPORT_HEADER,
    EXPORT_SAFE,
    OBSERVATION_COLUMNS,
    READINGS_TABLE,
    ReadingColumns,
    clean_dimension,
    clean_observations,
    filter_min_population,
    filter_named,
)
from seasonvar.operators.clustering import (
    FittedClusters,
    NoFeatureRowsError,
    NullFeatureError,
    assemble_features,
    cluster_centres,
    complete_rows,
    fit_kmeans,
    fit_layout,
    fitted_centres,
    require_clusterable,
)
from seasonvar.operators.enrich import (
    MAX_BROADCAST_ROWS,
    OUTCOMES,
    STRATEGIES,
    choose_strategy,
    enrichment_coverage,
    fits_broadcast,
    large_town_rows,
    left_join_enrich,
    salted_merge_join,
)
from seasonvar.operators.persist import STORAGE_LEVELS, persist
from seasonvar.operators.stats import (
    FEATURE_COLUMNS,
    MONTHLY_COLUMNS,
    combine_monthly_partials,
    monthly_partials,
    monthly_stats,
    year_over_year_stddev,
)

__all__ = [
    "EXPORT_HEADER",
    "EXPORT_SAFE",
    "FEATURE_COLUMNS",
    "MAX_BROADCAST_ROWS",
    "MONTHLY_COLUMNS",
    "OUTCOMES",
    "OBSERVATION_COLUMNS",
    "READINGS_TABLE",
    "STORAGE_LEVELS",
    "STRATEGIES",
    "FittedClusters",
    "NoFeatureRowsError",
    "NullFeatureError",
    "ReadingColumns",
    "assemble_features",
    "choose_strategy",
    "clean_dimension",
    "clean_observations",
    "cluster_centres",
    "combine_monthly_partials",
    "complete_rows",
    "enrichment_coverage",
    "filter_min_population",
    "filter_named",
    "fit_kmeans",
    "fit_layout",
    "fitted_centres",
    "fits_broadcast",
    "large_town_rows",
    "left_join_enrich",
    "monthly_partials",
    "monthly_stats",
    "persist",
    "require_clusterable",
    "salted_merge_join",
    "year_over_year_stddev",
]
