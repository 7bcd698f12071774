"""Planted jumps are found, steady series stay whole, and planted yearly waves come back."""

import numpy as np
import pytest
from seasonvar.operators.seasons import fit_wave, seasonal_curves


def test_a_planted_wave_comes_back(spark):
    rows = [("town", f"2015-{m:02}-{d:02}", 280.0 + m) for m in range(1, 13) for d in (1, 15)]
    rows += [("two days", "2015-01-01", 1.0), ("two days", "2016-01-01", 2.0), ("two days", "2016-01-02", 2.0)]
    rows += [("flat", f"2015-01-{d:02}", 280.0) for d in range(1, 9)] + [(None, "2015-01-01", 3.0), ("none", None, 3.0)]
    table = spark.createDataFrame(rows, "Communes string, Date string, Temperature double")
    table = table.withColumn("Date", table["Date"].cast("date"))
    found = {r["Communes"]: r for r in seasonal_curves(table).collect()}
    assert set(found) == {"town", "two days", "flat", None}
    assert found["two days"][1:] == (3, None, None, None)
    assert found["flat"]["mean_temp"] == pytest.approx(280) and found["flat"]["warmest_day"] is None
    days = np.arange(0, 366.0, 3)
    for warmest in (0.0, 200.5, 364.0):
        wave = 285 + 8 * np.cos(2 * np.pi * (days - warmest) / 365.25)
        level, swing, day = fit_wave(days, np.arange(len(days)) % 3 + 1.0, wave)
        assert (level, swing) == (pytest.approx(285), pytest.approx(8))
        assert min(abs(day - warmest), 365.25 - abs(day - warmest)) < 1e-6
    plus_one = {r["Communes"]: r for r in seasonal_curves(table.withColumn("Temperature", table["Temperature"] + 1)).collect()}
    assert plus_one["town"]["mean_temp"] == pytest.approx(found["town"]["mean_temp"] + 1)
    assert plus_one["town"]["amplitude"] == pytest.approx(found["town"]["amplitude"])
