"""The usual course of temperature through the year: a wave of one year's length."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

YEAR_DAYS = 365.25

_CURVES = "{entity} string, readings long, mean_temp double, amplitude double, warmest_day double"


def fit_wave(days: np.ndarray, counts: np.ndarray, means: np.ndarray) -> tuple[float | None, ...]:
    """Least-squares mean, swing and warmest day of a yearly wave through daily means.

    ``counts`` tells how many readings each day's mean stands for. With fewer than three days there is no
    fit, and without a swing no warmest day.
    """
    if len(days) < 3:
        return None, None, None
    angles = 2 * np.pi * days / YEAR_DAYS
    weights = np.sqrt(counts)
    terms = np.column_stack([np.ones(len(days)), np.cos(angles), np.sin(angles)])
    # Taking the mean off first keeps all digits for the swing.
    usual = np.average(means, weights=counts)
    (level, a, b), *_ = np.linalg.lstsq(terms * weights[:, None], (means - usual) * weights, rcond=1e-14)
    swing = float(np.hypot(a, b))
    warmest = float(np.arctan2(b, a) / (2 * np.pi) * YEAR_DAYS % YEAR_DAYS)
    return float(level + usual), swing, warmest % YEAR_DAYS if swing >= 1e-6 else None


def seasonal_curves(readings: DataFrame, entity: str = "Communes") -> DataFrame:
    """Mean level, seasonal swing and warmest day of each town, or other ``entity``.

    ``readings`` are typed readings; those without a date or temperature don't count. Returns the entity,
    ``readings`` (their number), ``mean_temp``, ``amplitude`` and ``warmest_day``, counted from 0 on 1 January.
    Readings are added up by day of the year before they are shuffled, so a fit sees 366 rows at most.
    """
    known = readings.where("Date is not null and Temperature is not null")
    day = (F.dayofyear("Date") - 1).alias("day")
    daily = known.groupBy(F.col(entity).alias("entity"), day).agg(
        F.count("*").alias("n"), F.avg("Temperature").alias("mean")
    )

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        found = fit_wave(*(rows[name].to_numpy(dtype=float) for name in ("day", "n", "mean")))
        columns = [entity, "readings", "mean_temp", "amplitude", "warmest_day"]
        return pd.DataFrame([(rows["entity"].iloc[0], rows["n"].sum(), *found)], columns=columns)

    return daily.groupBy("entity").applyInPandas(fit, _CURVES.format(entity=f"`{entity}`"))
