"""From raw readings and the town table to the year-over-year variability features.

The plan is declared once and left to Catalyst: the readings scan keeps four columns and
carries the name filter, the population filter moves onto the town table, and the outer join
becomes an inner one. Which join runs depends on the measured size of the large-town keys:

* bounded (the usual case, a town table): the keys are broadcast and every reading probes them
  inside the scan's code-generated stage, with no shuffle of the readings at all;
* too large to broadcast: readings are first reduced to partial aggregates per (code text,
  entity, year, month) with a map-side combine, and only those partials are shuffled into the
  join, so a town holding a third of all readings adds a few hundred rows, not a third of them.

Either way the monthly and yearly levels are hash aggregations with partial pre-aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from seasonvar.operators.cleaning import (
    OBSERVATION_COLUMNS,
    ReadingColumns,
    clean_dimension,
    clean_observations,
    filter_named,
)
from seasonvar.operators.enrich import (
    MAX_BROADCAST_ROWS,
    choose_strategy,
    join_large_towns,
    large_town_keys,
)
from seasonvar.operators.stats import (
    DEFAULT_ENTITY,
    combine_monthly_partials,
    monthly_partials,
    monthly_stats,
    year_over_year_stddev,
)

POPULATION_THRESHOLD = 1000


def named_readings(
    readings_raw: DataFrame,
    columns: ReadingColumns | None = None,
    measure: str = "int",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Typed readings that carry a town name, with the raw columns in ``keep``."""
    return filter_named(clean_observations(readings_raw, columns, measure, keep))


def large_town_monthly_stats(
    readings: DataFrame,
    towns: DataFrame,
    threshold: int = POPULATION_THRESHOLD,
    entity: Sequence[str] = DEFAULT_ENTITY,
    code_match: str = "int",
    strategy: str = "auto",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Monthly mean, minimum and maximum per (entity, year, month) over large towns' readings.

    ``readings`` are named, typed readings; ``towns`` the typed town table. A reading counts
    once per town row of at least ``threshold`` residents that its code matches.
    """
    entity = tuple(entity)
    keys = large_town_keys(towns, threshold)
    how = choose_strategy(keys, strategy, max_broadcast_rows)
    needed = list(dict.fromkeys(["CodePostal", *entity, "year", "month", "Temperature"]))
    rows = readings.select(*needed)
    if how == "broadcast":
        return monthly_stats(join_large_towns(rows, keys, "broadcast", code_match), entity)
    groups = list(dict.fromkeys(["CodePostal", *entity, "year", "month"]))
    partials = monthly_partials(rows, groups)
    return combine_monthly_partials(join_large_towns(partials, keys, "sort_merge", code_match), entity)


def variability_features(
    readings_raw: DataFrame,
    towns_raw: DataFrame,
    *,
    columns: ReadingColumns | None = None,
    threshold: int = POPULATION_THRESHOLD,
    entity: Sequence[str] = DEFAULT_ENTITY,
    measure: str = "int",
    code_match: str = "int",
    strategy: str = "auto",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """How much each calendar month's temperature varies from year to year, per entity.

    Returns ``*entity, month, std_avg_temp, std_min_temp, std_max_temp``: the sample standard
    deviations across years of the monthly mean, minimum and maximum, over readings of towns
    with at least ``threshold`` residents.

    * ``entity``: grouping columns, the town name by default (towns sharing a name merge);
      ``("CodePostal",)`` keeps towns apart by the code text written on the reading. Raw
      columns work too: ``("station_id",)`` compares stations.
    * ``measure``: ``int`` truncates readings to whole numbers first; ``double`` keeps them.
    * ``code_match``: ``int`` joins codes as numbers (``'01001'`` is town 1001, ``'2A004'``
      matches nothing); ``text`` joins on the exact text, so alphanumeric codes match.
    * ``strategy``: ``auto``, ``broadcast`` or ``sort_merge`` for the town join.
    """
    keep = [name for name in entity if name not in OBSERVATION_COLUMNS]
    readings = named_readings(readings_raw, columns, measure, keep)
    towns = clean_dimension(towns_raw, code_match=code_match)
    monthly = large_town_monthly_stats(
        readings, towns, threshold, entity, code_match, strategy, max_broadcast_rows
    )
    return year_over_year_stddev(monthly, entity)
