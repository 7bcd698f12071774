"""Structured Streaming: monthly aggregates and heat waves from newly arriving readings."""

from seasonvar.streaming.heat import current_heat_waves, latest_highs, start_daily_highs
from seasonvar.streaming.monthly import (
    EXPORT_SCHEMA,
    READING_SCHEMA,
    features_from_partials,
    monthly_stats_from_partials,
    start_monthly_partials,
)

__all__ = [
    "EXPORT_SCHEMA",
    "READING_SCHEMA",
    "current_heat_waves",
    "features_from_partials",
    "latest_highs",
    "monthly_stats_from_partials",
    "start_daily_highs",
    "start_monthly_partials",
]
