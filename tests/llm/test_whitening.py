"""Whitening against a plain eigenvalue decomposition of all rows."""

import numpy as np
import pytest

from seasonvar.llm import whitening
from seasonvar.llm.whitening import Whitening, distinct_vectors, scaled_vector, whiten

SCHEMA = "vec_id long, e array<float>, x string, k1 int, copies int"


def table(spark, vectors, more=()):
    rows = [(n, v.tolist() if v is not None else None, "x", 1, 1) for n, v in enumerate(vectors)]
    return spark.createDataFrame(rows + list(more), SCHEMA).repartition(3)


@pytest.mark.parametrize("share", [3, 1_000_000])
def test_equals_a_plain_decomposition(spark, monkeypatch, share):
    monkeypatch.setattr(whitening, "SHARE_OF_COMMON", share)
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(400, 10)) @ draw.normal(size=(10, 10)) / 9).astype(np.float32)
    vectors[100:300] = vectors[7]  # half of all rows share a vector
    unusable = [(900, None, "x", 1, 1), (901, [1.0, None], "x", 1, 1), (902, [float("nan")] * 10, "x", 1, 1),
                (903, [float("-inf")] * 10, "x", 1, 1), (904, [], "x", 1, 1)]
    found = whiten(table(spark, vectors, unusable), scaled_vector("e")).orderBy("vec_id").collect()
    x = np.floor(1024 * vectors.astype(float)).astype(int) + 100_000
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    top = np.argsort(-values)[:8]
    white = centred @ directions[:, top] / np.sqrt(values[top])
    got = np.array([row["whitened"] for row in found])
    signs = np.sign((got * white).sum(axis=0))
    assert [row["vec_id"] for row in found] == list(range(400))
    assert np.allclose(got * signs, white, atol=1e-9)
    assert np.allclose(found[0]["explained"], values[top] / values.sum(), rtol=1e-9)
    sums = [int(s) for s in x.sum(axis=0)]
    exact = [sum((400 * int(c) - s) ** 2 for c, s in zip(row, sums, strict=True)) for row in x]
    assert [row["deviation"] for row in found] == exact
    assert found[0]["n"] == 400 and found[0]["identity_error"] < 1e-9


def test_each_vector_can_weigh_one(spark):
    vectors = np.array([[1, 0], [1, 0], [1, 0], [0, 1], [0, 0]], dtype=np.float32)
    rows = table(spark, vectors)
    x = rows.select(scaled_vector("e").alias("x"))
    assert sorted(row["weight"] for row in distinct_vectors(x).collect()) == [1, 1, 3]
    found = whiten(rows, scaled_vector("e"), weights="one").collect()
    assert {row["n"] for row in found} == {3} and len(found) == 5
    with pytest.raises(ValueError, match="unknown weights"):
        distinct_vectors(x, "none")


def test_nothing_to_whiten(spark):
    alike = table(spark, np.ones((4, 3), dtype=np.float32))
    assert [(r["deviation"], r["whitened"]) for r in whiten(alike, scaled_vector("e")).collect()] == [(0, [])] * 4
    assert whiten(alike.limit(0), scaled_vector("e")).collect() == []
    assert whiten(table(spark, [None]), scaled_vector("e")).collect() == []


def test_deviations_are_exact_or_null():
    x = np.array([[0, 3], [2**20, 5]])
    none = np.zeros(0)
    for total in (1, 3, 3 * 10**12):
        sums = [total * 2**19 + 1, total * 4]
        fitted = Whitening(total, sums, np.zeros((0, 2)), none, none)
        exact = [sum((total * int(c) - s) ** 2 for c, s in zip(row, sums, strict=True)) for row in x]
        assert fitted.deviations(x) == [d if d < 2**63 else None for d in exact]
