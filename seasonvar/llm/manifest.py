"""Merkle manifest of a table: one digest for all of it, and a proof for each row.

Each row is a leaf. The leaves of a group, in the order of their ids, form a binary tree, and the
groups' roots form another one above them. A row's proof holds the digests beside its path to the
root: whoever keeps only the root can tell with it whether the row is unchanged.

Trees are cut into superblocks of neighbouring nodes. One pass reduces each to its
top node, until one node is left. On the way back, the nodes of a superblock meet the part of the
proof above it, and one task completes their proofs. So no task holds more than a superblock,
however large a group is.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasonvar.llm.work import stored

BLOCK_LEVELS = 10
"""Levels of a tree that are reduced together. A superblock has two to this power nodes."""

_NODES = "tree string, pos long, size long, node string"
_PROVEN = "tree string, pos long, name string, node string, subroot string, root string, proof string, folded string"


def digest_of(*values: Column | str) -> Column:
    """The digest of a row: SHA-256 over its values, each led by its length in bytes.

    A value is written ``<bytes>:<value>`` and NULL ``-``, so no two rows run together.
    """

    def written(value: Column | str) -> Column:
        value = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(written, values)).cast("binary"), 256)


def _joined(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def fold(digest: str | None, proof: str) -> str | None:
    """The root that follows from a leaf and its proof.

    A proof has one step for each level, from the leaf to the root: ``<`` and the digest that stands
    to the left, ``>`` and the one to the right, or ``.`` where the node stands alone.
    """
    at = 0
    while digest is not None and at < len(proof):
        other = "" if proof[at] == "." else proof[at + 1 : at + 65]
        digest = _joined(other, digest) if proof[at] == "<" else _joined(digest, other)
        at += 1 + len(other)
    return digest


def _levels(digests: list[str], size: int, height: int) -> list[list[str]]:
    """The nodes of a superblock, level by level. ``size`` is the number of nodes in its whole tree:
    only the last superblock of a larger tree can hold too few to need all its levels."""
    levels = [digests]
    for _ in range(min(height, (size - 1).bit_length())):
        below = levels[-1]
        levels.append([_joined(*below[n : n + 2]) for n in range(0, len(below), 2)])
    return levels


def _top(nodes: pd.DataFrame, height: int) -> pd.DataFrame:
    nodes = nodes.sort_values("pos")
    first = nodes.iloc[0]
    top = _levels(nodes["node"].tolist(), int(first["size"]), height)[-1][0]
    found = [first["tree"], int(first["pos"]) >> height, -(-int(first["size"]) >> height), top]
    return pd.DataFrame([found], columns=["tree", "pos", "size", "node"])


def _step(level: list[str], n: int) -> str:
    if n % 2:
        return "<" + level[n - 1]
    return ">" + level[n + 1] if n + 1 < len(level) else "."


def _proven(nodes: pd.DataFrame, above: pd.DataFrame, height: int) -> pd.DataFrame:
    """Complete the proofs of a superblock's nodes with the part above it, and fold them."""
    if nodes.empty:
        return pd.DataFrame(columns=[field.split()[0] for field in _PROVEN.split(", ")])
    nodes, above = nodes.sort_values("pos"), above.iloc[0]
    levels = _levels(nodes["node"].tolist(), int(nodes["size"].iloc[0]), height)
    proofs = [above["proof"]]
    for level in reversed(levels[:-1]):
        proofs = [_step(level, n) + proofs[n // 2] for n in range(len(level))]
    found = nodes[["tree", "pos", "name", "node"]].assign(
        subroot=above["subroot"], root=above["root"], proof=proofs
    )
    claims = [None if pd.isna(claim) else claim for claim in nodes["claim"]]
    return found.assign(folded=list(map(fold, claims, proofs)))


def _block(height: int) -> Column:
    return F.shiftright("pos", height).alias("block")


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Number the rows of each ``tree`` from 0, in ``order``, and add the tree's size.

    Rows are dealt into ranges of about equal size first, so a large tree is numbered in parts.
    Equal rows can be parted too: any order of them gives the same tree.
    """
    rows = rows.withColumn("any", F.monotonically_increasing_id())
    ranges = rows.repartitionByRange("tree", *order, "any").withColumn("part", F.spark_partition_id())
    ranges = stored(ranges, "manifest-ranges")
    # At most one row for each tree and range that meet.
    counts = ranges.groupBy("tree", "part").agg(F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    before = F.sum("n").over(whole.orderBy("part")) - F.col("n")
    counts = counts.select("tree", "part", before.alias("before"), F.sum("n").over(whole).alias("size"))
    within = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order, "any"))
    numbered = ranges.withColumn("within", within).join(counts, ["tree", "part"])
    numbered = numbered.withColumn("pos", F.col("before") + F.col("within") - 1)
    return stored(numbered.select("tree", "pos", "size", "name", "node", "claim"), "manifest-leaves")


def _reduced(leaves: DataFrame, height: int) -> list[DataFrame]:
    """The leaves, the top nodes of their superblocks, those of these nodes, and so on up to the roots."""
    levels, most = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while most > 1:
        tops = levels[-1].groupBy("tree", _block(height)).applyInPandas(lambda nodes: _top(nodes, height), _NODES)
        levels.append(stored(tops, "manifest-nodes"))
        most = -(-most >> height)
    return levels


def _with_proofs(levels: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """Proofs of the leaves. ``above`` has the rest of the proof for each tree."""
    none = F.lit(None).cast("string")
    # A tree that is a single leaf still passes through here once.
    for level in reversed(levels[:-1] or levels):
        if level is not levels[0]:
            level = level.withColumns({"name": none, "claim": none})
        nodes = level.groupBy("tree", _block(height))
        outer = above.select("tree", "pos", "subroot", "root", "proof").groupBy("tree", F.col("pos").alias("block"))
        above = nodes.cogroup(outer).applyInPandas(lambda own, outer: _proven(own, outer, height), _PROVEN)
    return above


def merkle_manifest(
    rows: DataFrame,
    leaf: Column,
    id_col: str = "doc_id",
    group_col: str = "lang",
    claim: Column | None = None,
    height: int = BLOCK_LEVELS,
) -> DataFrame:
    """Digest, group root, root and proof of every row.

    ``leaf`` gives a row's digest (see :func:`digest_of`). Leaves of a group are ordered by id, NULL
    first, then by digest; groups by their UTF-8 bytes, NULL first. A node without a neighbour is
    hashed alone. ``claim`` is a digest to check against the manifest, by default the leaf:
    ``folded`` is the root that follows from it and the row's proof, NULL for a NULL claim.

    Returns the id, ``leaf``, ``subroot``, ``root``, ``proof`` (read by :func:`fold`) and ``folded``, one row
    for each row, repeated ones too. Other columns don't matter. An empty table has no rows.
    """
    id_type = rows.schema[id_col].dataType
    leaves = rows.select(
        # An empty text for NULL and a mark before any other value: NULL sorts first, joins work.
        F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("tree"),
        F.col(id_col).alias("id"),
        F.col(id_col).cast("string").alias("name"),
        leaf.alias("node"),
        (leaf if claim is None else claim).alias("claim"),
    )
    # Dealing into ranges reads its input twice: texts are hashed only once.
    by_group = _reduced(_placed(stored(leaves, "manifest-digests"), ["id", "node"]), height)
    no_text = F.lit("")
    groups = by_group[-1].select(
        no_text.alias("tree"), F.col("tree").alias("name"), "node", F.lit(None).cast("string").alias("claim")
    )
    over_groups = _reduced(_placed(groups, ["name"]), height)
    root = over_groups[-1].select("tree", "pos", no_text.alias("subroot"), F.col("node").alias("root"), no_text.alias("proof"))
    above = _with_proofs(over_groups, root, height).select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("pos"), F.col("node").alias("subroot"), "root", "proof"
    )
    found = _with_proofs(by_group, stored(above, "manifest-groups"), height)
    return found.select(
        F.col("name").cast(id_type).alias(id_col), F.col("node").alias("leaf"), "subroot", "root", "proof", "folded"
    )
