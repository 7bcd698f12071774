"""Whitening of embeddings: decorrelated components of variance one.

Collections of embeddings repeat themselves: the same page, the same vector. Equal vectors are
grouped first and carry their number of rows as a weight, so sums, covariance and projection touch
each distinct vector once. A vector that many rows share is never gathered in one task: rows only
look up what was found for their vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonvar.llm.work import stored

SHARE_OF_COMMON = 1_000
"""A vector is common if over one in so many rows holds it. So there are never more of them."""

_MOST = float(1 << 50)
_EXACT = 2.0**63
_BATCH = 4_096
_RANK = 1e-12


def scaled_vector(vector: Column | str, scale: int = 1024, shift: int = 100_000) -> Column:
    """``floor(scale * c) + shift`` of every component, as a long.

    NULL if the vector is NULL or empty or a component is NULL or not finite. Scaled components beyond 2**50
    count as 2**50.
    """
    vector = F.col(vector) if isinstance(vector, str) else vector
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & (F.size(vector) > 0)

    def scaled(c: Column) -> Column:
        bounded = F.greatest(F.least(c.cast("double") * scale, F.lit(_MOST)), F.lit(-_MOST))
        return F.floor(bounded) + shift

    return F.when(usable, F.transform(vector, scaled))


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening.

    ``total`` is the sum of all weights and ``sums`` the exact weighted sum of each dimension.
    ``directions`` holds one unit eigenvector of the covariance in each row, by falling eigenvalue;
    ``variances`` are these eigenvalues and ``explained`` their shares of the whole variance.
    """

    total: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors minus the mean. Whole parts are taken off first, so nothing is lost to rounding."""
        whole = np.array([s // self.total for s in self.sums], dtype=np.int64)
        rest = np.array([s % self.total / self.total for s in self.sums])
        return (vectors - whole).astype(np.float64) - rest

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.directions.T / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Squared distance from the mean times ``total**2``, exact; None if it doesn't fit in a long."""
        about = np.square(self.centred(vectors)).sum(axis=1) * float(self.total) ** 2
        # Whole-number arithmetic wraps around at 2**64, which cancels out where the result fits.
        total = np.array(self.total, dtype=np.int64)
        sums = np.array([(s + (1 << 63)) % (1 << 64) - (1 << 63) for s in self.sums], dtype=np.int64)
        exact = np.square(vectors * total - sums).sum(axis=1).tolist()
        return [d if rough < _EXACT * (1 - 1e-9) else None for d, rough in zip(exact, about.tolist(), strict=True)]


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _scatter(
    distinct: DataFrame, width: int, centred: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Weighted sum of the outer products of all centred vectors.

    Each task adds up its own vectors in one matrix product per batch and passes on one matrix.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for start in range(0, len(batch), _BATCH):
                part = batch.slice(start, _BATCH)
                rows = centred(_matrix(part.column(0)))
                weights = part.column(1).to_numpy(zero_copy_only=False).astype(np.float64)
                total += (rows * weights[:, None]).T @ rows
        cells = np.arange(width * width)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel())], ["cell", "value"])

    cells = distinct.select("x", "weight").mapInArrow(products, "cell long, value double")
    # One number for each pair of dimensions, however many vectors there are.
    found = cells.groupBy("cell").agg(F.sum("value").alias("value")).collect()
    matrix = np.zeros(width * width)
    matrix[[row["cell"] for row in found]] = [row["value"] for row in found]
    return matrix.reshape(width, width)


def distinct_vectors(vectors: DataFrame, weights: str = "counts") -> DataFrame:
    """Each distinct vector ``x`` with its weight: its number of rows (``counts``) or 1 (``one``)."""
    if weights not in ("counts", "one"):
        raise ValueError(f"unknown weights {weights!r}; expected 'counts' or 'one'")
    counted = vectors.groupBy("x").agg(F.count("*").alias("copies"))
    weight = F.col("copies") if weights == "counts" else F.lit(1).cast("long")
    return counted.withColumn("weight", weight)


def fit_whitening(distinct: DataFrame, components: int = 8) -> Whitening | None:
    """Fit on distinct vectors with weights. None if there are none.

    All vectors must be equally long. Directions without variance can't be whitened and are left
    out, so there may be fewer than ``components``, or none.
    """
    longest, shortest, total = distinct.agg(F.max(F.size("x")), F.min(F.size("x")), F.sum("weight")).first()
    if total is None:
        return None
    if longest != shortest:
        raise ValueError(f"vectors of {shortest} to {longest} components have no common covariance")
    terms = distinct.select("weight", F.posexplode("x").alias("at", "c"))
    value = F.col("c").cast("decimal(20,0)") * F.col("weight").cast("decimal(18,0)")
    found = terms.groupBy("at").agg(F.sum(value).alias("total")).collect()
    sums = [int(row["total"]) for row in sorted(found, key=lambda row: row["at"])]
    none = np.zeros(0)
    mean = Whitening(total, sums, np.zeros((0, longest)), none, none)
    covariance = _scatter(distinct, longest, mean.centred) / total
    values, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    top = np.argsort(-values)[:components]
    top = top[values[top] > _RANK * max(values[-1], 0)]
    spread = np.trace(covariance) or 1.0
    return Whitening(total, sums, directions[:, top].T.copy(), values[top], values[top] / spread)


def identity_error(distinct: DataFrame, fitted: Whitening) -> float:
    """How far the whitened vectors' covariance is from the identity, at the worst place."""
    width = len(fitted.variances)
    if not width:
        return 0.0
    scatter = _scatter(distinct, width + 1, lambda x: np.column_stack([fitted(x), np.ones(len(x))]))
    mean = scatter[-1, :-1] / fitted.total
    covariance = scatter[:-1, :-1] / fitted.total - np.outer(mean, mean)
    return float(np.abs(covariance - np.eye(width)).max())


def _keys(vector: str) -> list[Column]:
    """128 bits that stand for a vector in joins."""
    return [F.xxhash64(vector).alias("k1"), F.xxhash64(F.lit(1), vector).alias("k2")]


def whiten(
    rows: DataFrame, vector: Column, id_col: str = "vec_id", components: int = 8, weights: str = "counts"
) -> DataFrame:
    """The whitened vector of each row whose ``vector`` (an array of longs) isn't NULL.

    Returns the id, ``n`` (sum of the fit weights), ``deviation`` (see :meth:`Whitening.deviations`),
    ``whitened`` and ``explained`` (arrays with one number for each component) and ``identity_error``.
    Repeated rows stay repeated, ids may be NULL, and other columns don't matter. Without rows, or without any
    variance, there is nothing to whiten: no rows, or empty arrays.
    """
    vectors = rows.select(F.col(id_col).alias("id"), vector.alias("x")).where(F.col("x").isNotNull())
    vectors = stored(vectors, "whitening-vectors")
    distinct = stored(distinct_vectors(vectors, weights), "whitening-distinct")
    fitted = fit_whitening(distinct, components)
    result = [F.col("id").alias(id_col), "n", "deviation", "whitened", "explained", "identity_error"]
    none = F.array().cast("array<double>")
    if fitted is None:
        return vectors.select(
            F.col("id").alias(id_col), *(F.lit(0).cast("long").alias(name) for name in ("n", "deviation")),
            none.alias("whitened"), none.alias("explained"), F.lit(0.0).alias("identity_error"),
        )

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH):
                part = batch.slice(start, _BATCH)
                x = _matrix(part.column(3))
                flat = pa.array(fitted(x).ravel())
                ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(fitted.variances))
                arrays = [*part.columns[:3], pa.array(fitted.deviations(x), pa.int64()), pa.ListArray.from_arrays(ends, flat)]
                yield pa.RecordBatch.from_arrays(arrays, ["k1", "k2", "copies", "deviation", "whitened"])

    schema = "k1 long, k2 long, copies long, deviation long, whitened array<double>"
    each = stored(distinct.select(*_keys("x"), "copies", "x").mapInArrow(found, schema), "whitening-found")
    is_common = F.col("copies") * SHARE_OF_COMMON > vectors.count()
    # Fewer than SHARE_OF_COMMON vectors by definition, so they fit in every task.
    common = F.broadcast(each.where(is_common).drop("copies"))
    keyed = vectors.select("id", *_keys("x"))
    key = ["k1", "k2"]
    others = keyed.join(common.select(*key), key, "left_anti").join(each.where(~is_common).drop("copies"), key)
    joined = keyed.join(common, key).unionByName(others)
    return joined.select(
        "*",
        F.lit(fitted.total).cast("long").alias("n"),
        F.array(*(F.lit(float(share)) for share in fitted.explained)).cast("array<double>").alias("explained"),
        F.lit(identity_error(distinct, fitted)).alias("identity_error"),
    ).select(*result)
