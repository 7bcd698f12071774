"""Name matching against an edit distance between all pairs."""

import random

from seasonvar.functions.spelling import accented_form, plain_form
from seasonvar.operators.matching import close_names, match_names


def edits(a, b):
    row = list(range(len(b) + 1))
    for n, x in enumerate(a, 1):
        last, row = row, [n]
        for m, y in enumerate(b, 1):
            row.append(min(last[m] + 1, row[-1] + 1, last[m - 1] + (x != y)))
    return row[-1]


def test_forms():
    assert plain_form("  SAINT-Étienne (Loire) ") == "saint etienne loire"
    assert plain_form("Belâert") == plain_form("BELÂERT ") == "belaert"
    assert accented_form("Belâert") == accented_form("BELÂERT ") == "belâert"
    assert plain_form("ﬁ ² Ⅳ İ") == "fi 2 iv i" and plain_form("--") == plain_form("") == ""


def test_close_names_equal_all_pairs(spark):
    draw = random.Random(9)
    names = sorted({"".join(draw.choices("ab c", k=draw.randrange(9))).strip() for _ in range(250)})
    own, official = names[::2], names[1::2] + names[:20]
    tables = [spark.createDataFrame([(name,) for name in part], "plain string") for part in (own, official)]
    for most in (0, 1, 2):
        expected = {(a, b, edits(a, b)) for a in own for b in official if a and b and edits(a, b) <= most}
        found = [tuple(row) for row in close_names(*tables, max_edits=most).collect()]
        assert len(found) == len(expected) and set(found) == expected


def test_the_nearest_name_with_accents_counts(spark):
    official = ["Belâert", "Belaert", "Saint-Denis", "Saint Denis", "Sainte-Denise", "Y", "Aÿ", "???", None, "Belâert"]
    spellings = ["BELÂERT ", "Belaert", "Belârt", "saint  denis", "Sant Denis", "Z", "???", "Nowhere", None, "Nowhere"]
    found = match_names(
        spark.createDataFrame([(name,) for name in spellings], "spelling string"),
        spark.createDataFrame([(name,) for name in official], "official_name string"),
    )
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("BELÂERT ", "Belâert", 0), ("Belaert", "Belaert", 0), ("Belârt", "Belâert", 1),
        ("saint  denis", "Saint-Denis", 0), ("saint  denis", "Saint Denis", 0),
        ("Sant Denis", "Saint-Denis", 1), ("Sant Denis", "Saint Denis", 1),
        ("Z", "Y", 1), ("???", None, None), ("Nowhere", None, None),
    ], key=str)


def test_repeated_spellings_are_compared_once(spark):
    """Each row is read once, and forms are made of distinct names only."""
    rows = spark.sparkContext.accumulator(0)

    def read(name):
        rows.add(1)
        return (name,)

    spellings = spark.sparkContext.parallelize(["Belâert", "Belârt"] * 500, 2).map(read)
    official = spark.createDataFrame([("Belâert",)], "official_name string")
    found = match_names(spark.createDataFrame(spellings, "spelling string"), official)
    assert sorted(map(tuple, found.collect())) == [("Belâert", "Belâert", 0), ("Belârt", "Belâert", 1)]
    assert rows.value == 1000
