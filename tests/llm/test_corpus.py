"""Operators that compare rows with each other, against brute force on small made-up tables."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from seasonvar.llm.near import near_duplicates
from seasonvar.llm.passages import without_repeated_passages
from seasonvar.llm.vectors import max_score, top_products, whole_components

SCHEMA = "doc_id long, text string, row string, starts int, component_id string"


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(6)

    def word():
        return f"w{draw.randrange(5000)}"

    found = [None, "", " \n", "one", "ONE", "one two", "a " * 300, "a " * 90]
    for size in (30, 120, 400):
        base = [word() for _ in range(size)]
        found.append(" ".join(base))
        for edits in range(0, 14):
            own = list(base)
            for place in draw.sample(range(size), edits):
                own[place] = word()
            found.append((" " if edits % 2 else "\n").join(own))
    shared = [word() for _ in range(50)]
    found += [" ".join([word() for _ in range(60)] + shared + [word()]) for _ in range(5)]
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(n, text, "x", 1, "y") for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_near_duplicate_groups_equal_all_pairs(docs, texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = {row["doc_id"]: row for row in near_duplicates(docs).collect()}
    assert [found[n]["component_id"] for n in range(len(texts))] == group
    assert [found[n]["n_shingles"] for n in range(len(texts))] == [len(own) for own in sets]
    assert [found[n]["kept"] for n in range(len(texts))] == [g == n for n, g in enumerate(group)]
    assert len(set(group)) < len(texts) - 10


def test_repeated_passages_equal_a_plain_count(docs, texts):
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    seen = {}
    for own in words:
        for i in range(len(own) - 34):
            seen[tuple(own[i : i + 35])] = seen.get(tuple(own[i : i + 35]), 0) + 1
    for row in without_repeated_passages(docs).collect():
        own = words[row["doc_id"]]
        gone = {j for i in range(len(own) - 34) if seen[tuple(own[i : i + 35])] > 1 for j in range(i, i + 35)}
        assert row["kept"] == " ".join(word for i, word in enumerate(own) if i not in gone)
        assert (row["n_words"], row["n_removed"]) == (len(own), len(gone))


def test_repeated_and_missing_rows(spark):
    text = " ".join(f"w{n}" for n in range(40))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, None)], "doc_id long, text string")
    assert sorted(row["n_removed"] for row in without_repeated_passages(docs).collect()) == [0, 40, 40, 40]
    assert {(r["doc_id"], r["component_id"], r["kept"]) for r in near_duplicates(docs).collect()} == {
        (1, 1, True), (None, 1, False), (2, 2, True),
    }
    assert near_duplicates(docs.limit(0)).collect() == []
    assert without_repeated_passages(docs.limit(0)).collect() == []


def test_top_products_equal_brute_force(spark):
    draw = np.random.default_rng(7)
    vectors = draw.normal(size=(300, 8)).round(1)
    vectors[100:140] = vectors[3]
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)]
    rows += [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8), (903, [float("inf")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, e array<float>").select("vec_id", whole_components("e").alias("v"))
    found = top_products(table.where("vec_id % 20 = 0"), table, k=5).collect()
    whole = np.floor(1024 * vectors.astype(np.float32).astype(float)).astype(int)
    for query in range(0, 300, 20):
        scores = whole @ whole[query]
        best = sorted((-s, n) for n, s in enumerate(scores.tolist()) if n != query)[:5]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert own == [(rank, n, -s) for rank, (s, n) in enumerate(best, 1)]
    assert {row["query_id"] for row in found} == set(range(0, 300, 20))
    assert top_products(table.limit(0), table).collect() == []


def test_every_query_meets_all_parts_of_a_large_table(spark, monkeypatch):
    """Small parts, each left in a task of its own."""
    monkeypatch.setattr("seasonvar.llm.vectors.SHARD_COMPONENTS", 300)
    monkeypatch.setattr("seasonvar.llm.vectors.GROUP_COMPONENTS", 50)
    whole = np.random.default_rng(9).integers(-50, 50, size=(300, 4))
    table = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(whole)], "vec_id long, v array<long>")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        found = top_products(table.where("vec_id % 10 = 0"), table, k=3).collect()
    finally:
        spark.conf.set(merging, before)
    expected = set()
    for query in range(0, 300, 10):
        best = sorted((-s, n) for n, s in enumerate((whole @ whole[query]).tolist()) if n != query)[:3]
        expected |= {(query, rank, n, -s) for rank, (s, n) in enumerate(best, 1)}
    assert set(map(tuple, found)) == expected and len(found) == len(expected)


@pytest.mark.parametrize("scale", [1, 1 << 8, 1 << 17])
def test_vector_search_over_many_blocks_equals_all_products(scale):
    """Long and short vectors, many equal ones, and scores of up to some 60 bits."""
    draw = np.random.default_rng(8)
    vectors = (draw.normal(size=(9000, 12)) * draw.exponential(300, size=(9000, 1))).astype(np.int64) * scale
    vectors[2000:5000] = vectors[1]
    vectors[5000:5020] = 0
    ids = draw.permutation(9000)
    asked = [0, 1, 2500, 5000, 7000, 8999]
    found = list(max_score(ids[asked], vectors[asked], ids, vectors, 10))
    for place, (names, scores) in zip(asked, found, strict=True):
        products = vectors @ vectors[place]
        best = [n for n in np.lexsort((ids, -products)) if n != place][:10]
        assert names.tolist() == ids[best].tolist()
        assert scores.astype(np.int64).tolist() == products[best].tolist()
