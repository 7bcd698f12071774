"""Deliveries taken in one by one: percentile summaries and typed storage."""

import os
import random

import pytest

from seasonvar.plans import intake
from seasonvar.plans.intake import load_delivery
from seasonvar.plans.percentiles import SHARES, add_delivery, temperature_percentiles

READINGS = "Communes string, month int, Temperature double"
HEADER = "ID station;Date;communes (name);communes (code);Température;nom"


def rank_error(values, share, found):
    """By how much of all values the rank of ``found`` misses the share."""
    lower = sum(value < found for value in values) / len(values)
    upper = sum(value <= found for value in values) / len(values)
    assert upper > lower, "no temperature of the group"
    return max(lower - share, share - upper, 0)


def test_percentiles_hold_their_bound_over_deliveries(spark, tmp_path):
    draw = random.Random(2)
    values = [round(draw.gauss(285, 8), 4) for _ in range(60_000)]
    parts = [sorted(values[:35_000]), values[35_000:35_010], values[35_010:]]
    for n, part in enumerate(parts, 1):
        rows = [("town", 7, value) for value in part] + [("small", 1, float(n)), ("town", None, 1.0), ("town", 7, None)]
        add_delivery(spark.createDataFrame(rows, READINGS).repartition(4), str(tmp_path / "kept"), n)
    # A delivery that is stored already adds nothing.
    add_delivery(spark.createDataFrame([("town", 7, 1.0)], READINGS), str(tmp_path / "kept"), 2)
    add_delivery(spark.createDataFrame([("town", 7, value) for value in values], READINGS), str(tmp_path / "whole"), 1)
    merged = {(r["Communes"], r["month"]): r for r in temperature_percentiles(spark, str(tmp_path / "kept")).collect()}
    whole = temperature_percentiles(spark, str(tmp_path / "whole")).first()
    assert set(merged) == {("town", 7), ("small", 1)}
    assert tuple(merged["small", 1]) == ("small", 1, 3, 1.0, 2.0, 3.0)
    for row in (merged["town", 7], whole):
        assert row["readings"] == 60_000
        for name, share in SHARES.items():
            assert rank_error(values, share, row[name]) <= 0.002


@pytest.fixture()
def lines(spark):
    # Made-up lines with unreadable, missing, quoted, short and surplus fields.
    rows = [
        HEADER, "1;2015-03-31T23:00:00+02:00;A;1;285.95;x", "1;2015-03-31T23:00:00+02:00;A;1;285.95;x", "1;;A;1;280;x",
        "1;31/03/2015;A;1;280;x", "1;2015-04-01;A;1;mq;x", "1; ;A;1; ;x", '1;2015-04-01;"A;B";1;"";x', "1;2015-04-01",
        "", "1;2015-04-02;A;1;280;x;more;fields", "1;2015-02-30;A;1;1e2;x",
    ]
    return spark.createDataFrame(list(enumerate(rows)), "line_no long, line string")


def test_each_line_is_stored_once(spark, lines, tmp_path):
    folder = str(tmp_path)
    # As after a failure: only some lines are there.
    load_delivery(lines.where("line_no < 6"), folder, "first")
    for _ in range(2):
        bad = load_delivery(lines, folder, "first").orderBy("line_no").collect()
    assert [(r["line_no"], r["bad_date"], r["bad_temperature"]) for r in bad] == [
        (4, True, False), (5, False, True), (6, True, True), (11, True, True)
    ]
    assert bad[0]["line"] == "1;31/03/2015;A;1;280;x"
    good = spark.read.parquet(f"{folder}/{intake.READINGS_FOLDER}").orderBy("line_no").collect()
    assert [r["line_no"] for r in good] == [1, 2, 3, 7, 8, 9, 10]
    assert (good[0]["year"], good[0]["month"], good[0]["Temperature"], str(good[0]["Date"])) == (2015, 3, 285, "2015-03-31")
    assert good[3]["Communes"] == "A;B" and good[3]["Temperature"] is None and good[5]["Date"] is None
    assert os.path.isdir(f"{folder}/{intake.READINGS_FOLDER}/year=2015/month=4")
    load_delivery(lines, folder, "second")
    assert spark.read.parquet(f"{folder}/{intake.READINGS_FOLDER}").count() == 14


def test_a_delivery_needs_a_header(lines, tmp_path):
    with pytest.raises(ValueError, match="no header"):
        load_delivery(lines.where("line_no > 0"), str(tmp_path), "first")
