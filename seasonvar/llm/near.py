"""Group near-duplicate documents with min-max hashing and exact confirmation.

A document's set holds its distinct five-word shingles. Under each random permutation both the
smallest and the largest shingle are kept, so half as many hash evaluations give as many signature
values, and each value agrees between two documents with a chance equal to their similarity.
Documents that agree in a whole band of values are candidates, and links are confirmed on full sets.

Large groups never meet pair by pair. Equal sets are one node. Shingles that only one node holds
bound its similarity to every other node, which settles most pairs without comparing them. In each
band the node with the fewest such shingles is compared with the others. Only nodes that remain
outside its component look for partners of their own, through the rarest shingles they share.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasonvar.llm.words import BLANK_SEPARATED, find_words, grams, mix, slices
from seasonvar.llm.work import row_key, stored

SHINGLE_WORDS = 5
SIMILARITY = 85
"""Intersection over union, in percent, from which two sets are linked."""

BANDS, BAND_VALUES = 20, 4
MISSES = 1 / 2_500_000
"""How often two sets that are just similar enough may miss each other in all bands."""


def bands_for(similarity: int) -> int:
    """As many bands as keep misses that rare at this similarity, ``BANDS`` at least."""
    agree = min(similarity / 100, 0.99) ** BAND_VALUES
    return max(BANDS, math.ceil(math.log(MISSES) / math.log(1 - agree)))


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles. Fewer words than a shingle make one."""
    words = find_words(texts, BLANK_SEPARATED, lower=True)
    hashes, bounds = words.hashes(), words.bounds.tolist()
    whole = grams(hashes, SHINGLE_WORDS)
    found = []
    for first, last in zip(bounds, bounds[1:], strict=False):
        size = min(SHINGLE_WORDS, last - first)
        own = whole[first : last - size + 1] if size == SHINGLE_WORDS else hashes[:0]
        if 0 < size < SHINGLE_WORDS:
            own = grams(hashes[first:last], size) + np.uint64(size)
        found.append(np.unique(own))
    return found


def band_hashes(sets: list[np.ndarray], count: int) -> np.ndarray:
    """For each non-empty set, a hash of each of the ``count`` bands of its signature."""
    factors = mix(np.arange(1, count * BAND_VALUES // 2 + 1, dtype=np.uint64)) | np.uint64(1)
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    values = np.empty((len(sets), 2 * len(factors)), dtype=np.uint64)
    for n, factor in enumerate(factors):
        permuted = flat * factor
        values[:, n] = np.minimum.reduceat(permuted, starts)
        values[:, n + len(factors)] = np.maximum.reduceat(permuted, starts)
    bands = np.zeros((len(sets), count), dtype=np.uint64) + np.arange(count, dtype=np.uint64)
    for n in range(BAND_VALUES):
        bands = mix(bands ^ values[:, n * count : (n + 1) * count])
    return bands.view(np.int64)


def _signature(text: Column, count: int) -> Column:
    @F.arrow_udf("n_shingles long, content binary, bands array<long>")
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for a, b in slices(texts):
                sets = shingle_sets(texts[a:b])
                full = [own for own in sets if len(own)]
                found = iter(band_hashes(full, count) if full else ())
                digests = [blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None for own in sets]
                bands = [next(found) if len(own) else None for own in sets]
                yield pa.StructArray.from_arrays(
                    [
                        pa.array(map(len, sets), pa.int64()),
                        pa.array(digests, pa.binary()),
                        pa.array(bands, pa.list_(pa.int64())),
                    ],
                    ["n_shingles", "content", "bands"],
                )

    return sign(text)


def _shingles(text: Column) -> Column:
    @F.arrow_udf("array<long>")
    def shingle(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for a, b in slices(texts):
                sets = [own.view(np.int64) for own in shingle_sets(texts[a:b])]
                yield pa.array(sets, pa.list_(pa.int64()))

    return shingle(text)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: ``node`` and ``component``.

    ``links`` has the columns ``a`` and ``b``. Each step hangs every node's larger neighbours on its
    smallest one, then its smaller neighbours, until all components are stars. The steps grow with
    the logarithm of the longest chain, and no step gathers a component in one place.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stored(links.where("a <> b").distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        state = now
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("least"))
        smallest = smallest.select("a", F.least("a", "least").alias("least"))
        larger = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(smallest, "a").where("b > least").select("b", "least")
        links = stored(smaller.union(smallest).toDF("a", "b").distinct(), "links")


def _possible(similarity: int) -> Column:
    """Whether two nodes ``x`` and ``y`` can be similar, given how many shingles are theirs alone."""
    shared = F.least(F.expr("x.n - x.alone"), F.expr("y.n - y.alone"))
    union = F.greatest(F.expr("x.n + y.alone"), F.expr("y.n + x.alone"))
    return 100 * shared >= similarity * union


def _rare_partners(members: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Pairs ``a`` and ``b`` of members of different groups that may be similar, one of them ``outside``.

    With each set in the order of how many nodes hold its shingles, two similar sets share one of their
    first few, the rarest. So pages made from one template only meet where they share something else. Of
    the groups that meet at a shingle, the largest is only looked up, so its nodes never meet each other.
    """
    holders = sets.select("node", F.explode("shingles").alias("shingle"))
    shared = holders.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    place = F.row_number().over(Window.partitionBy("node").orderBy("holders", "shingle"))
    ranked = holders.join(shared, "shingle").join(members, "node")
    # Shingles of one node alone are the rarest, so they come first.
    ranked = ranked.withColumn("place", F.col("alone") + place)
    rarest = ranked.where(100 * (F.col("n") - F.col("place") + 1) >= similarity * F.col("n"))
    node = F.struct("node", "n", "place", "component", "outside")
    rarest = stored(rarest.select("shingle", "component", node.alias("x")), "rare-shingles")
    groups = rarest.groupBy("shingle", "component").agg(F.count("*").alias("nodes"))
    groups = groups.groupBy("shingle").agg(F.max_by("component", "nodes").alias("main"), F.count("*").alias("groups"))
    own = rarest.join(groups.where("groups > 1").select("shingle", "main"), "shingle")
    own = own.where("component <> main").select("shingle", "x")
    pairs = own.join(rarest.select("shingle", F.col("x").alias("y")), "shingle")
    # If this is the first one they share, only what follows in both can be shared too.
    most = F.least(F.expr("x.n - x.place"), F.expr("y.n - y.place")) + 1
    pairs = pairs.where("x.component <> y.component and (x.outside or y.outside)")
    pairs = pairs.where((100 + similarity) * most >= similarity * F.expr("x.n + y.n"))
    return pairs.select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b")).distinct()


def _compared(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs ``a`` and ``b`` with the size of their sets' intersection, and whether that makes
    them similar."""
    first = sets.select(F.col("node").alias("a"), F.col("shingles").alias("a_set"))
    second = sets.select(F.col("node").alias("b"), F.col("shingles").alias("b_set"))
    common = F.size(F.array_intersect("a_set", "b_set"))
    sizes = F.size("a_set") + F.size("b_set")
    found = pairs.join(first, "a").join(second, "b")
    found = found.select("a", "b", sizes.alias("sizes"), common.cast("long").alias("common"))
    similar = 100 * F.col("common") >= similarity * (F.col("sizes") - F.col("common"))
    return found.select("a", "b", "common", similar.alias("similar"))


def grouped_rows(docs: DataFrame, id_col: str, text_col: str, similarity: int) -> DataFrame:
    """Each row's id, ``row`` (see :func:`row_key`), ``n_shingles``, ``component_id`` and ``component``.

    ``component`` is the key of one row of its group, so it also tells groups without ids apart.
    """
    keyed = docs.select(
        F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row"), F.col(text_col).alias("text")
    )
    signature = _signature(F.col("text"), bands_for(similarity)).alias("s")
    signed = stored(keyed.select("id", "row", signature).select("id", "row", "s.*"), "signatures")
    nodes = signed.where("n_shingles > 0").groupBy("content").agg(
        F.min("row").alias("node"), F.min("id").alias("id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")
    )
    members = nodes.select("node", "n", F.explode("bands").alias("band"))
    crowded = members.groupBy("band").count().where("count > 1")
    members = stored(members.join(crowded, "band", "left_semi"), "candidates")

    texts = keyed.join(members.select(F.col("node").alias("row")).distinct(), "row", "left_semi")
    texts = texts.select("row", _shingles(F.col("text")).alias("shingles"))
    sets = stored(texts.select(F.col("row").alias("node"), "shingles").dropDuplicates(["node"]), "shingles")

    holders = sets.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle")
    alone = holders.agg(F.count("*").alias("holders"), F.min("node").alias("node")).where("holders = 1")
    alone = alone.groupBy("node").agg(F.count("*").alias("alone"))
    members = members.join(alone, "node", "left").fillna(0, ["alone"])
    members = stored(members.where(100 * F.expr("n - alone") >= similarity * F.col("n")), "members")

    centre = F.min(F.struct("alone", "node", "n")).alias("y")
    centres = members.groupBy("band").agg(centre)
    around = members.select("band", F.struct("alone", "node", "n").alias("x")).join(centres, "band")
    pairs = around.where("x.node <> y.node").where(_possible(similarity))
    pairs = pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
    compared = stored(_compared(pairs, sets, similarity), "centre-pairs")
    links = compared.where("similar").select("a", "b")
    groups = connected_components(links)

    placed = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = stored(placed.select("band", "node", "n", "alone", "component"), "placed")
    of_centre = centres.join(placed, "band").where("y.node = node").select("band", F.col("component").alias("main"))
    outside = F.max(F.col("component") != F.col("main")).alias("outside")
    nodes_of = placed.join(of_centre, "band").groupBy("node", "n", "alone", "component").agg(outside)
    pairs = _rare_partners(nodes_of, sets, similarity)
    more = stored(_compared(pairs, sets, similarity), "other-pairs").where("similar")
    if not more.isEmpty():
        groups = connected_components(links.union(more.select("a", "b")))

    nodes = nodes.select("content", "node", "id").join(groups, "node", "left")
    nodes = nodes.select("content", "id", F.coalesce("component", "node").alias("component"))
    smallest = nodes.groupBy("component").agg(F.min("id").alias("component_id"))
    named = nodes.join(smallest, "component").select("content", "component", "component_id")
    result = signed.join(named, "content", "left")
    component = F.when(F.col("content").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return result.select(
        "id", "row", "n_shingles", component.alias("component_id"), F.coalesce("component", "row").alias("component")
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: int = SIMILARITY
) -> DataFrame:
    """Group documents that are linked by similar sets of shingles, directly or through others.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. Returns, for each row of
    ``docs``: the id, ``n_shingles``, ``component_id`` (the smallest id of its group) and ``kept``
    (whether that is its own id). NULL, empty and blank texts have no shingles and are alone. Rows
    without an id are grouped but give no group its id; rows that share an id are kept together.
    """
    found = grouped_rows(docs, id_col, text_col, similarity)
    found = found.select(F.col("id").alias(id_col), "n_shingles", "component_id")
    return found.withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def one_of_each_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: int = SIMILARITY
) -> DataFrame:
    """One row of each group of near duplicates, with all columns: one with the smallest id.

    Of rows that repeat both id and text one stays, also where they have no id or no words.
    """
    found = grouped_rows(docs, id_col, text_col, similarity)
    first = F.min(F.struct(F.col("id").isNull(), "id", "row"))["row"].alias("row")
    kept = found.groupBy("component").agg(first).select("row")
    repeated = found.groupBy("row").count().where("count > 1").select("row", F.lit(True).alias("repeated"))
    kept = stored(kept.join(repeated, "row", "left"), "kept-rows")
    keyed = docs.select(F.struct("*").alias("doc"), row_key(id_col, text_col).alias("row"))
    once = keyed.join(kept.where("repeated is null"), "row", "left_semi")
    # Only rows that have repeats are brought together.
    again = keyed.join(kept.where("repeated"), "row", "left_semi").groupBy("row").agg(F.first("doc").alias("doc"))
    return once.select("doc.*").union(again.select("doc.*"))
