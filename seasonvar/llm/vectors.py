"""Exact top-k search by inner product over integer vectors, with MaxScore pruning.

Every component is a query term, and its column of the candidates the term's postings. A group of
terms adds at most the length of the query within the group times the length of the candidate. By
this bound each query splits its terms: the small ones that together can't reach the k-th best score
found so far are non-essential. Only the essential terms' postings are traversed in full. The others
are probed for those candidates that can still compete. Candidates come in blocks, the longest
first, so the search ends at the first block that is too short to compete at all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_COMPONENTS = 1 << 20
"""Components of candidates that one task holds at a time: 16,384 vectors of 64 components."""

GROUP_COMPONENTS = 1 << 21
"""Components of queries that one task holds at a time."""

_FIRST = 512
_BLOCK = 4_096
_STEP = 8
_TOGETHER = 256
_FOUND = "query_id long, vec_id long, score long"


def whole_components(vector: Column | str, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of every component; NULL if one is NULL or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of equal width; components that a shorter vector lacks are zero."""
    lists = vectors.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = np.array(lists.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)
    found = np.zeros((len(lists), width), dtype=np.int64)
    found[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return found


def _top(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > k:
        high = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[high], scores[high]
    best = np.lexsort((ids, -scores))[:k]
    return ids[best], scores[best]


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors, dtype=np.float64).sum(axis=1))


def _exact_kind(largest: float) -> type:
    """The fastest number type that holds every whole number up to the largest score."""
    return np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64


def max_score(
    own_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the k candidates with the highest inner products, ties to smaller ids.

    A candidate with the query's own id is left out. Yields ids and scores, the best first.
    """
    lengths = _lengths(vectors)
    order = np.argsort(-lengths, kind="stable")
    ids, lengths = ids[order], lengths[order]
    kind = _exact_kind(_lengths(queries).max() * lengths[0])
    cuts = range(_FIRST, len(ids), _BLOCK)
    names, reach = np.split(ids, cuts), np.split(lengths, cuts)
    blocks = [np.ascontiguousarray(vectors[own].T, dtype=kind) for own in np.split(order, cuts)]
    queries = queries.astype(kind)
    for start in range(0, len(queries), _TOGETHER):
        some = queries[start : start + _TOGETHER]
        for own, query, scores in zip(own_ids[start:], some, some @ blocks[0], strict=False):
            others = names[0] != own
            best = _top(names[0][others], scores[others], k)
            yield _search_rest(own, query, best, zip(blocks[1:], names[1:], reach[1:], strict=True), k)


def _search_rest(
    own: int,
    query: np.ndarray,
    best: tuple[np.ndarray, np.ndarray],
    blocks: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Improve the best candidates with those of further blocks (postings, ids, falling lengths)."""
    terms = np.argsort(-np.abs(query))
    # The query's length without its first n terms; a little more, so that rounding drops nothing.
    squares = np.square(query[terms], dtype=np.float64)
    rest = np.sqrt(np.append(np.cumsum(squares[::-1])[::-1], 0)) * (1 + 1e-9)
    for postings, names, lengths in blocks:
        least = float(best[1][-1]) if len(best[1]) == k else -np.inf
        seen = min(np.count_nonzero(rest * lengths[0] >= least), len(terms))
        if not seen:
            break
        scores = query[terms[:seen]] @ postings[terms[:seen]]
        alive = np.flatnonzero((scores + rest[seen] * lengths >= least) & (names != own))
        scores = scores[alive]
        while seen < len(terms) and len(alive):
            probed = terms[seen : seen + _STEP]
            scores += query[probed] @ postings[probed].take(alive, axis=1)
            seen += len(probed)
            competitive = scores + rest[seen] * lengths[alive] >= least
            alive, scores = alive[competitive], scores[competitive]
        if len(alive):
            best = _top(np.append(best[0], names[alive]), np.append(best[1], scores), k)
    return best


def _components(rows: DataFrame) -> int:
    return rows.agg(F.sum(F.size("v"))).first()[0] or 0


def top_products(
    queries: DataFrame, candidates: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "v"
) -> DataFrame:
    """For each query the k candidates with the highest inner product, its own id left out.

    Both tables have integer ids and ``array<long>`` vectors (see :func:`whole_components`).
    Returns ``query_id``, ``rank`` from 1, the id as ``vec_id`` and ``score``; ties go to smaller
    ids. Rows with a NULL id or vector take no part. An id that appears several times in a table
    counts once, with the smallest of its vectors. Every query meets every candidate, in blocks
    that bound each task's memory.
    """
    pick = [F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v")]
    queries, candidates = queries.select(*pick).dropna(), candidates.select(*pick).dropna()
    groups = _components(queries) // GROUP_COMPONENTS + 1
    shards = _components(candidates) // SHARD_COMPONENTS + 1

    def placed(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        # Both tables need numbers of one type: Spark deals equal numbers of two types to different tasks.
        part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias(own)
        rows = rows.groupBy("id").agg(F.min("v").alias("v"))
        return rows.select("id", "v", part, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(asked) and len(held):
            lengths = [t["v"].combine_chunks().value_lengths() for t in (asked, held)]
            width = max(1, *(pc.max(x).as_py() for x in lengths))
            own_ids, ids = asked["id"].to_numpy(), held["id"].to_numpy()
            best = max_score(own_ids, _matrix(asked["v"], width), ids, _matrix(held["v"], width), k)
            for own, (names, scores) in zip(own_ids, best, strict=True):
                found.append((np.full(len(names), own), names, scores.astype(np.int64)))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [[]] * 3
        return pa.table({n: pa.array(x, pa.int64()) for n, x in zip(("query_id", "vec_id", "score"), columns, strict=True)})

    asked = placed(queries, "query_group", groups, "shard", shards).groupBy("query_group", "shard")
    held = placed(candidates, "shard", shards, "query_group", groups).groupBy("query_group", "shard")
    found = asked.cogroup(held).applyInArrow(search, _FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
