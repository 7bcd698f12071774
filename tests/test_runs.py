"""Gaps and heat waves against plain loops over made-up readings."""

import datetime as dt
import random

import pytest

from seasonvar.operators.runs import daily_highs, heat_waves, reporting_gaps
from seasonvar.streaming.heat import current_heat_waves, latest_highs, start_daily_highs

START = dt.date(2012, 2, 20)
SCHEMA = "station_id string, obs_time string, arrival_no long, temperature string"


def made_up_readings(seed, stations=4, days=60, count=900):
    """Readings on random days, some repeated, corrected or unreadable."""
    draw = random.Random(seed)
    rows = []
    for number in range(count):
        day = START + dt.timedelta(draw.randrange(days))
        time = f"{day}T{draw.choice(['00', '12'])}:00:00+01:00"
        temperature = draw.choice([f"{296 + draw.random() * 5:.2f}"] * 8 + ["mq", None, "298.15"])
        rows.append((f"s{draw.randrange(stations)}", time, number, temperature))
    rows.append(("s0", "2012-02-30", count, "300"))
    draw.shuffle(rows)
    return rows


def number(text):
    return None if text in (None, "mq") else float(text)


def plain_waves(rows):
    latest = {}
    for station, time, arrival, temperature in sorted(rows, key=lambda row: row[2]):
        latest[station, time] = number(temperature)
    highs = {}
    for (station, time), value in latest.items():
        if value is not None and "02-30" not in time:
            key = station, dt.date.fromisoformat(time[:10])
            highs[key] = max(value, highs.get(key, value))
    found = []
    for station, day in sorted(key for key, value in highs.items() if value >= 298.15):
        before = found[-1] if found else [None]
        if before[0] == station and before[2] + dt.timedelta(1) == day:
            before[2:] = day, before[3] + 1, max(before[4], highs[station, day])
        else:
            found.append([station, day, day, 1, highs[station, day]])
    return sorted(tuple(wave) for wave in found if wave[3] >= 3)


def test_gaps_equal_a_plain_loop(spark):
    rows = made_up_readings(1, count=150)
    covered = {}
    for station, time, _, temperature in rows:
        if number(temperature) is not None and "02-30" not in time:
            covered.setdefault(station, set()).add(dt.date.fromisoformat(time[:10]))
    expected = []
    for station, days in covered.items():
        day = min(days)
        while day < max(days):
            day += dt.timedelta(1)
            if day not in days:
                if expected and expected[-1][0] == station and expected[-1][2] == day - dt.timedelta(1):
                    expected[-1][2:] = day, expected[-1][3] + 1
                else:
                    expected.append([station, day, day, 1])
    table = spark.createDataFrame(rows + rows[:40], SCHEMA)
    assert sorted(map(tuple, reporting_gaps(table).collect())) == sorted(map(tuple, expected))
    assert reporting_gaps(table.limit(0)).collect() == []


def test_waves_end_at_cool_and_missing_days(spark):
    rows = [("a", f"2020-07-{day:02}", day, "299") for day in (1, 2, 3, 5, 6, 7, 8, 30, 31)]
    rows += [("a", "2020-08-01", 40, "301.5"), ("a", "2020-07-04", 41, "298.14"), ("b", "2020-08-02", 42, "310")]
    found = heat_waves(daily_highs(spark.createDataFrame(rows, SCHEMA))).orderBy("first_day").collect()
    assert [(str(r["first_day"]), r["days"], r["peak"]) for r in found] == [
        ("2020-07-01", 3, 299.0), ("2020-07-05", 4, 299.0), ("2020-07-30", 3, 301.5)
    ]


@pytest.mark.parametrize("seed", [2, 3])
def test_stream_equals_a_single_run_after_each_batch(spark, tmp_path, seed):
    """Readings arrive in any order in five parts, and the stream is stopped and started again after each."""
    rows = made_up_readings(seed)
    source, highs, checkpoint = (str(tmp_path / name) for name in ("source", "highs", "checkpoint"))
    for part in range(5):
        spark.createDataFrame(rows[part::5], SCHEMA).coalesce(1).write.mode("append").parquet(source)
        readings = spark.readStream.schema(SCHEMA).parquet(source)
        start_daily_highs(readings, highs, checkpoint).awaitTermination()
        seen = [row for before in range(part + 1) for row in rows[before::5]]
        assert sorted(map(tuple, current_heat_waves(spark, highs).collect())) == plain_waves(seen)
    # A repeated batch would append the same values again.
    written = spark.read.parquet(highs)
    written.write.parquet(f"{highs}-twice")
    written.write.mode("append").parquet(f"{highs}-twice")
    assert sorted(map(tuple, current_heat_waves(spark, f"{highs}-twice").collect())) == plain_waves(rows)


def test_state_has_one_row_for_each_year_of_a_station(spark, tmp_path):
    source, highs, checkpoint = (str(tmp_path / name) for name in ("source", "highs", "checkpoint"))
    days = [START.replace(year=year) + dt.timedelta(n) for year in (2012, 2013) for n in range(0, 300, 10)]
    rows = [(station, f"{day}T12:00:00+01:00", n, "299") for station in "ab" for n, day in enumerate(days)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(source)
    stream = start_daily_highs(spark.readStream.schema(SCHEMA).parquet(source), highs, checkpoint)
    stream.awaitTermination()
    states = [state["numRowsTotal"] for progress in stream.recentProgress for state in progress["stateOperators"]]
    assert max(states) == 4
    found = {(row["station_id"], row["day"]) for row in latest_highs(spark, highs).collect()}
    assert found == {(station, day) for station in "ab" for day in days}
