"""The manifest against a tree built in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from seasonvar.llm.manifest import digest_of, fold, merkle_manifest

SCHEMA = "doc_id long, lang string, text string, node string, pos string, size int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def written(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(leaves):
    """Root of a tree, and for each leaf the digests beside its path."""
    level, places, proofs = leaves, list(range(len(leaves))), ["" for _ in leaves]
    while len(level) > 1:
        for n, place in enumerate(places):
            other = place ^ 1
            beside = level[other] if other < len(level) else ""
            proofs[n] += ("<" if other < place else ">") + beside if beside else "."
            places[n] = place // 2
        level = [digest(*level[n : n + 2]) for n in range(0, len(level), 2)]
    return level[0], proofs


def expected(rows):
    groups = {}
    for doc_id, lang, text in rows:
        own = digest(written(doc_id), written(lang), written(text))
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, own))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: plain_tree([own for *_, own in sorted(groups[name])]) for name in names}
    root, above = plain_tree([trees[name][0] for name in names])
    return [
        (doc_id if known else None, own, trees[name][0], root, proof + rest)
        for name, rest in zip(names, above, strict=True)
        for (known, doc_id, own), proof in zip(sorted(groups[name]), trees[name][1], strict=True)
    ]


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_equals_a_plain_tree(spark, levels):
    rows = [(n * 7 % 101, "en", f"text {n}") for n in range(37)]
    rows += [(500 + n, "é", "x" * n) for n in range(5)] + [(600, None, None), (601, "", ""), (602, "Z", "long " * 9000)]
    # Repeated rows, rows that share an id, and rows without one.
    rows += [(3, "fr", "same"), (3, "fr", "same"), (3, "fr", "other"), (None, "fr", "a"), (None, "fr", "b")]
    docs = spark.createDataFrame([(*row, "clash", "clash", 1) for row in rows], SCHEMA).repartition(3)
    found = merkle_manifest(docs, digest_of("doc_id", "lang", "text"), height=levels).collect()
    got = [(r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof"]) for r in found]
    assert sorted(got, key=str) == sorted(expected(rows), key=str)
    assert all(r["folded"] == r["root"] == fold(r["leaf"], r["proof"]) for r in found)


def test_a_changed_row_leads_elsewhere(spark):
    docs = spark.createDataFrame([(n, "en", f"text {n}") for n in range(20)], "doc_id long, lang string, text string")
    changed = F.when(F.col("doc_id") == 4, F.lit("changed")).otherwise(F.col("text"))
    claim = F.when(F.col("doc_id") != 5, digest_of("doc_id", "lang", changed))
    found = merkle_manifest(docs, digest_of("doc_id", "lang", "text"), claim=claim).collect()
    assert [r["doc_id"] for r in found if r["folded"] not in (r["root"], None)] == [4]
    assert [r["doc_id"] for r in found if r["folded"] is None] == [5]


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(1, "en", "a")], "doc_id long, lang string, text string")
    leaf = digest_of("doc_id", "lang", "text")
    only = merkle_manifest(docs, leaf).first()
    assert only["leaf"] == only["subroot"] == only["root"] == only["folded"] and only["proof"] == ""
    assert merkle_manifest(docs.limit(0), leaf).collect() == []
