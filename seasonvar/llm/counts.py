"""Token counts that follow edits without encoding the whole text again.

A text is cut before spaces that begin a word, and between a word and punctuation: byte-level
pre-tokens never reach over such a cut, so the parts can be counted one by one. Some parts in a row
are a leaf of the text's segment tree, which keeps the leaves' lengths and the token sums of all
subtrees. An edit touches a few leaves; only their new text is encoded, and the sums on the way to
the root are updated. A leaf that outgrows twice its size is split.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from seasonvar.llm.words import WORD_THEN_MARK, by_distinct_word, cut_texts, slices

LEAF_PARTS = 32
"""Words, about, in a leaf."""

TREE = "struct<lengths: array<int>, sums: array<int>>"
EDITS = "array<struct<start: int, end: int, replacement: string>>"

_SPACE = ord(" ")
# First bytes that may begin a white-space character; a cut before them would not be safe.
_MAY_BE_SPACE = np.zeros(256, dtype=bool)
_MAY_BE_SPACE[[*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = True


def _safe_cuts(data: np.ndarray) -> np.ndarray:
    begins = np.zeros(len(data), dtype=bool)
    begins[:-1] = (data[:-1] == _SPACE) & ~_MAY_BE_SPACE[data[1:]]
    begins[1:] |= WORD_THEN_MARK[0][data[:-1]] & WORD_THEN_MARK[1][data[1:]]
    return begins


class TokenCounter:
    """Counts tokens part by part with the tokenizers library, each distinct part once."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task on each core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.kept: dict[int, int] = {}

    def count(self, parts: list[str]) -> list[int]:
        """Tokens of each part. A plain ASCII word, with or without a space, is one pre-token."""
        merge = self.tokenizer.model.tokenize
        plain = [part.isascii() and part.removeprefix(" ").isalpha() for part in parts]
        others = [part for part, is_plain in zip(parts, plain, strict=True) if not is_plain]
        found = iter(self.tokenizer.encode_batch_fast(others, add_special_tokens=False))
        return [
            len(merge(part.replace(" ", "Ġ")) if is_plain else next(found))
            for part, is_plain in zip(parts, plain, strict=True)
        ]

    def leaves(self, texts: pa.Array) -> list[tuple[list[int], list[int]]]:
        """Lengths in characters and token counts of each text's leaves."""
        parts = cut_texts(texts, _safe_cuts)
        starts, bounds, data = parts.starts, parts.bounds, parts.data
        results, places = by_distinct_word(parts, self.count, self.kept)
        counts = np.array(results, dtype=np.int64)[places] if results else np.zeros(0, np.int64)
        characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
        found = []
        for a, b in zip(bounds.tolist(), bounds[1:].tolist(), strict=False):
            cuts = np.arange(a, b, LEAF_PARTS)
            ends = characters[np.append(starts[cuts], parts.ends[b - 1] if b > a else 0)]
            sums = np.add.reduceat(counts[a:b], cuts - a) if b > a else counts[:0]
            found.append((np.diff(ends).tolist(), sums.tolist()))
        return found


def _grow(leaves: list[int]) -> list[int]:
    """A segment tree: node 1 is the root, node n has the children 2n and 2n + 1."""
    size = 1 << max(0, (len(leaves) - 1).bit_length())
    tree = [0] * size + leaves + [0] * (size - len(leaves))
    for node in range(size - 1, 0, -1):
        tree[node] = tree[2 * node] + tree[2 * node + 1]
    return tree


def _set_leaf(tree: list[int], leaf: int, count: int) -> None:
    node = len(tree) // 2 + leaf
    change = count - tree[node]
    while node:
        tree[node] += change
        node //= 2


def token_tree(text: Column | str, tokenizer_json: str) -> Column:
    """The segment tree of each whole text's token counts; its second sum is the text's total.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file. NULL and empty texts have
    a tree without leaves and a total of 0.
    """

    @F.arrow_udf(TREE)
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(tokenizer_json)
        for texts in batches:
            found = [own for a, b in slices(texts) for own in counter.leaves(texts[a:b])]
            yield _trees([lengths for lengths, _ in found], [_grow(counts) for _, counts in found])

    return count(text)


def _trees(lengths: list[list[int]], sums: list[list[int]]) -> pa.StructArray:
    kind = pa.list_(pa.int32())
    return pa.StructArray.from_arrays(
        [pa.array(lengths, kind), pa.array(sums, kind)], ["lengths", "sums"]
    )


def apply_edits(text: str, edits: list[dict]) -> str:
    """The text after its edits: replacements of character ranges of the old text."""
    for edit in sorted(edits, key=lambda e: (e["start"], e["end"]), reverse=True):
        text = text[: edit["start"]] + (edit["replacement"] or "") + text[edit["end"] :]
    return text


def _follow(
    counter: TokenCounter, text: str, lengths: list[int], tree: list[int], edits: list[dict]
) -> int:
    """Update a tree in place and return how many characters were encoded again."""
    if not lengths:
        lengths.append(0)
        tree[:] = _grow([0])
    starts = np.append(0, np.cumsum(lengths))
    # A cut is safe by the characters on its sides, so leaves whose border is edited count too.
    low = [max(0, edit["start"] - 2) for edit in edits]
    high = [edit["end"] for edit in edits]
    last = len(lengths) - 1
    touched = sorted(
        (
            min(int(np.searchsorted(starts, a, side="right")) - 1, last),
            min(int(np.searchsorted(starts, b, side="right")) - 1, last),
            n,
        )
        for n, (a, b) in enumerate(zip(low, high, strict=True))
    )
    groups: list[tuple[int, int, list[dict]]] = []
    for a, b, n in touched:
        if groups and a <= groups[-1][1]:
            groups[-1] = (groups[-1][0], max(b, groups[-1][1]), [*groups[-1][2], edits[n]])
        else:
            groups.append((a, b, [edits[n]]))
    encoded, changed = 0, []
    for a, b, own in groups:
        begin = int(starts[a])
        moved = [e | {"start": e["start"] - begin, "end": e["end"] - begin} for e in own]
        new = apply_edits(text[begin : int(starts[b + 1])], moved)
        encoded += len(new)
        (sizes, counts), slots = counter.leaves(pa.array([new]))[0], b - a + 1
        if slots < len(sizes) <= 2 * slots:
            sizes, counts = ([sum(x[n : n + 2]) for n in range(0, len(x), 2)] for x in (sizes, counts))
        spare = [0] * (slots - len(sizes))
        changed.append((a, b, sizes + spare, counts + spare))
    if all(len(sizes) == b - a + 1 for a, b, sizes, _ in changed):
        for a, b, sizes, counts in changed:
            lengths[a : b + 1] = sizes
            for leaf, count in enumerate(counts, a):
                _set_leaf(tree, leaf, count)
        return encoded
    # More leaves than before: the sums are added up anew, without encoding anything.
    first = len(tree) // 2
    leaves = tree[first : first + len(lengths)]
    for a, b, sizes, counts in reversed(changed):
        lengths[a : b + 1], leaves[a : b + 1] = sizes, counts
    tree[:] = _grow(leaves)
    return encoded


def edited_token_tree(
    text: Column | str, tree: Column | str, edits: Column | str, tokenizer_json: str
) -> Column:
    """The tree after edits of the text: a struct of the new ``tree`` and the characters
    ``encoded`` again.

    ``edits`` are replacements of ranges of the old text (see ``EDITS``), in code points, ends
    exclusive. They may not overlap or reach over the text's end. A NULL list edits nothing; a NULL
    replacement removes its range.
    """

    @F.arrow_udf(f"tree {TREE}, encoded int")
    def follow(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        counter = TokenCounter(tokenizer_json)
        for texts, trees, changes in batches:
            lengths, sums, encoded = [], [], []
            for old, own, edit in zip(texts, trees, changes, strict=True):
                edit, own = edit.as_py(), own.as_py()
                lengths.append(own["lengths"])
                sums.append(own["sums"])
                encoded.append(
                    _follow(counter, old.as_py() or "", lengths[-1], sums[-1], edit) if edit else 0
                )
            yield pa.StructArray.from_arrays(
                [_trees(lengths, sums), pa.array(encoded, pa.int32())], ["tree", "encoded"]
            )

    return follow(text, tree, edits)
