"""Find benchmark passages in documents with Wu-Manber multi-pattern search over words.

A benchmark item contributes every run of ``window`` consecutive words as a pattern; an item of
fewer words is one pattern. The search looks at the block of words that would end a pattern. A
shift table tells how far that block lies from the end of any pattern, so most positions are
skipped unread; where the shift is zero, the patterns ending in that block are compared word by
word. Many documents are searched side by side, each in stretches that move on by themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonvar.llm.words import ALPHANUMERIC, find_words, gram_starts, mix, slices
from seasonvar.llm.work import stored

PART_BYTES = 16 << 20
"""Benchmark text that one search holds in each task. A larger benchmark is searched in parts."""

_STRETCH = 256
_SHIFT_BITS = 20
_RESULT = "n_words long, hits array<struct<start: int, end: int>>, items array<string>"


class _PatternsOfLength:
    """Shift table and suffix buckets of all patterns of one length.

    A pattern is the place in ``words`` where it begins, so overlapping ones share their words.
    """

    def __init__(self, words: np.ndarray, starts: np.ndarray, items: np.ndarray, length: int):
        self.length, self.block, self.words = length, min(2, length), words
        self.shifts = np.full(1 << _SHIFT_BITS, length - self.block + 1, dtype=np.int64)
        for end in range(self.block - 1, length):
            keys = self.block_keys(words, starts + end)
            np.minimum.at(self.shifts, keys & np.uint64((1 << _SHIFT_BITS) - 1), length - 1 - end)
        suffixes = self.block_keys(words, starts + length - 1)
        order = np.argsort(suffixes)
        self.suffixes, self.starts, self.items = suffixes[order], starts[order], items[order]

    def block_keys(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        keys = words[ends]
        return keys if self.block == 1 else mix(words[ends - 1] * np.uint64(3) + keys)

    def search(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and item of every occurrence; none reaches over a text's border."""
        first = bounds[:-1] + self.length - 1
        stretches = np.maximum(-(-(bounds[1:] - first) // _STRETCH), 0)
        text = np.repeat(np.arange(len(first)), stretches)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        at = first[text] + nth * _STRETCH
        ends = np.minimum(at + _STRETCH, bounds[text + 1])
        possible = []
        while len(at):
            keys = self.block_keys(words, at)
            shifts = self.shifts[keys & np.uint64((1 << _SHIFT_BITS) - 1)]
            possible.append(at[shifts == 0])
            at = at + np.maximum(shifts, 1)
            at, ends = at[at < ends], ends[at < ends]
        ends = np.concatenate(possible) if possible else np.zeros(0, dtype=np.int64)
        keys = self.block_keys(words, ends)
        low = np.searchsorted(self.suffixes, keys, side="left")
        counts = np.searchsorted(self.suffixes, keys, side="right") - low
        starts = np.repeat(ends - self.length + 1, counts)
        rows = np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        same = np.ones(len(rows), dtype=bool)
        for offset in range(self.length):
            same[same] = self.words[self.starts[rows[same]] + offset] == words[starts[same] + offset]
        return starts[same], self.items[rows[same]]


class PatternSet:
    """All patterns of some benchmark items, by length."""

    def __init__(self, items: list[str | None], texts: list[str | None], window: int):
        words = find_words(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True)
        hashes, sizes = words.hashes(), np.diff(words.bounds)
        self.names, self.groups = items, []
        for length in np.unique(np.minimum(sizes, window)).tolist():
            if not length:
                continue
            starts = gram_starts(words.bounds, length)
            owners = np.searchsorted(words.bounds, starts, side="right") - 1
            # Shorter items are patterns as a whole.
            own = (sizes[owners] == length) | (length == window)
            self.groups.append(_PatternsOfLength(hashes, starts[own], owners[own], length))

    def search(self, texts: pa.Array) -> pa.StructArray:
        words = find_words(texts, ALPHANUMERIC, lower=True)
        hashes, bounds = words.hashes(), words.bounds
        edges = np.zeros(len(hashes) + 1, dtype=np.int64)
        found = [np.zeros((0, 2), dtype=np.int64)]
        for group in self.groups:
            starts, items = group.search(hashes, bounds)
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + group.length, -1)
            found.append(np.stack([np.searchsorted(bounds, starts, side="right") - 1, items], 1))
        # Occurrences never cross a border between texts, so neither do ranges cut at borders.
        hit = np.cumsum(edges)[:-1] > 0
        before = np.concatenate(([False], hit[:-1]))
        after = np.concatenate((hit[1:], [False]))
        before[bounds[:-1][bounds[:-1] < len(hit)]] = False
        after[bounds[1:][bounds[1:] > 0] - 1] = False
        starts, ends = np.flatnonzero(hit & ~before), np.flatnonzero(hit & ~after) + 1
        owner = np.searchsorted(bounds, starts, side="right") - 1
        ranges = pa.StructArray.from_arrays(
            [pa.array((x - bounds[owner]).astype(np.int32)) for x in (starts, ends)],
            ["start", "end"],
        )
        names: list[set[str]] = [set() for _ in range(len(texts))]
        for text, item in np.unique(np.concatenate(found), axis=0).tolist():
            if self.names[item] is not None:
                names[text].add(self.names[item])
        range_ends = np.searchsorted(starts, bounds).astype(np.int32)
        return pa.StructArray.from_arrays(
            [
                pa.array(np.diff(bounds)),
                pa.ListArray.from_arrays(pa.array(range_ends), ranges),
                pa.array([sorted(own) for own in names], pa.list_(pa.string())),
            ],
            ["n_words", "hits", "items"],
        )


def benchmark_hits(
    text: Column | str,
    benchmark: DataFrame,
    window: int = 10,
    item_col: str = "item_id",
    text_col: str = "text",
) -> Column:
    """Where benchmark passages occur in each whole text: a struct of

    - ``n_words``: the words of the text (runs of letters and digits, A-Z lower-cased);
    - ``hits``: the word ranges covered by occurrences, merged, ends exclusive;
    - ``items``: ids, as text and sorted as text, of the items that occur.

    NULL and empty texts have no words. Items without words match nothing; items without an id hit
    words but are not listed; items that share an id count as one. Each task holds the whole benchmark in
    memory: :func:`with_benchmark_hits` searches one of any size.
    """
    patterns = benchmark.select(
        F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text")
    )
    rows = patterns.orderBy("item", "text").collect()
    names, texts = [row["item"] for row in rows], [row["text"] for row in rows]

    @F.arrow_udf(_RESULT)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        found = PatternSet(names, texts, window)
        for batch in batches:
            parts = [found.search(batch[a:b]) for a, b in slices(batch)]
            yield pa.concat_arrays(parts) if parts else found.search(batch)

    return search(text)


def _merged(hits: Column) -> Column:
    """Ranges that overlap or touch, put together."""

    def add(found: Column, hit: Column) -> Column:
        last = F.try_element_at(found, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], hit["end"]).alias("end"))
        grown = F.concat(F.slice(found, 1, F.greatest(F.size(found) - 1, F.lit(0))), F.array(longer))
        return F.when(last["end"] >= hit["start"], grown).otherwise(F.concat(found, F.array(hit)))

    none = F.array().cast("array<struct<start: int, end: int>>")
    return F.aggregate(F.array_sort(hits), none, add)


def with_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    into: str = "benchmark",
    window: int = 10,
    text_col: str = "text",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """The documents with a column ``into`` that holds what :func:`benchmark_hits` finds.

    A benchmark (``item_id`` and ``text``) of more than ``part_bytes`` is cut into parts by a hash of its items. Each
    part is searched in a pass of its own, which keeps only the texts it hits.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // part_bytes))
    part_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    first, *others = (benchmark.where(part_of == part) for part in range(parts))
    found = docs.withColumn(into, benchmark_hits(text_col, first, window))
    if not others:
        return found
    text = F.col(text_col)
    # 128 bits stand for a text.
    key = [F.xxhash64(text).alias("k1"), F.xxhash64(F.lit(1), text).alias("k2")]
    texts = docs.select(text.alias("text"), *key).where("text is not null")
    hit = [
        stored(
            texts.select("k1", "k2", benchmark_hits("text", part, window).alias("more")).where(F.size("more.hits") > 0),
            "benchmark-part",
        )
        for part in others
    ]
    more = reduce(DataFrame.union, hit).distinct().groupBy("k1", "k2").agg(
        F.flatten(F.collect_list("more.hits")).alias("hits"), F.flatten(F.collect_list("more.items")).alias("items")
    )
    keyed = found.select(F.struct("*").alias("doc"), *key).join(more, ["k1", "k2"], "left")
    own = F.col("doc")[into]
    both = F.struct(
        own["n_words"].alias("n_words"),
        _merged(F.concat(own["hits"], "hits")).alias("hits"),
        F.array_sort(F.array_distinct(F.concat(own["items"], "items"))).alias("items"),
    )
    whole = F.when(F.col("hits").isNull(), own).otherwise(both).alias(into)
    return keyed.select(*(F.col("doc")[name].alias(name) for name in found.columns if name != into), whole)
