"""Optional caching of an intermediate table at a named storage level."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

# The storage levels a job may be asked to cache at, by name.
STORAGE_LEVELS = {
    "MEMORY_ONLY": StorageLevel.MEMORY_ONLY,
    "MEMORY_AND_DISK": StorageLevel.MEMORY_AND_DISK,
    "DISK_ONLY": StorageLevel.DISK_ONLY,
    "MEMORY_AND_DISK_DESER": StorageLevel.MEMORY_AND_DISK_DESER,
}


def persist(df: DataFrame, level: str | None) -> DataFrame:
    """Cache ``df`` at the named level and return it; a falsy level leaves it uncached.

    Cached blocks lost with an executor are rebuilt from the plan, so the job survives it. The
    caller releases the cache with ``unpersist()`` once the last action that needs it is done.
    """
    if not level:
        return df
    if level not in STORAGE_LEVELS:
        raise ValueError(f"unknown storage level {level!r}; expected one of {sorted(STORAGE_LEVELS)}")
    return df.persist(STORAGE_LEVELS[level])
