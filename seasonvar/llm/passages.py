"""Remove passages that stand in more than one place, found with a count-min prefilter.

A window is a run of consecutive words. Each window is represented by its anchor: of the shorter
word runs inside it the one with the smallest hash. Equal windows have equal anchors, so an
anchor's count is never below its windows' counts. A first pass counts anchors in a count-min sketch
of fixed size, one partial sketch per task, merged in slices. The sketch may overestimate but never
miss a repeat. A second pass groups, exactly, only windows whose anchor is estimated to repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonvar.llm.words import BLANK_SEPARATED, Words, find_words, gram_starts, grams, slices
from seasonvar.llm.work import row_key

WINDOW = 35
MOST_CELLS = 1 << 29
"""Cells of a sketch row. Two rows of one bit a cell reach every task: 128 MB at most. Beyond some
billion words the fuller sketch lets more windows through to the exact pass; results stay the same."""

_SLICE_CELLS = 1 << 22
_SHARD_WINDOWS = 1 << 21
_REMEMBERED = 1 << 18
_PLACES = "part int, windows binary, rows binary, starts binary"
_PLACE_NAMES = ["part", "windows", "rows", "starts"]
_BUCKETS = ["bucket", "rows", "starts"]


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all windows, the position of each one's anchor, and hashes by position."""
    size = window // 3 or 1
    starts = gram_starts(words.bounds, window)
    if not len(starts):
        return starts, starts, np.zeros(0, dtype=np.uint64)
    hashes = grams(words.hashes(), size)
    # The upper half orders by hash; the lower half tells positions, so ties go to the first.
    lowest = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    covered, reach = 1, window - size + 1
    while covered < reach:
        step = min(covered, reach - covered)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        covered += step
    return starts, (lowest[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64), hashes


def _cells(hashes: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each hash in both rows of the sketch; the second row follows the first."""
    mask = np.uint64(cells - 1)
    return hashes & mask, ((hashes >> np.uint64(32)) & mask) + np.uint64(cells)


def _repeated_cells(texts: DataFrame, cells: int, window: int) -> np.ndarray:
    """One bit for each sketch cell that counted two anchors or more."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for a, b in slices(batch.column(0)):
                words = find_words(batch.column(0)[a:b], BLANK_SEPARATED)
                _, places, hashes = _anchors(words, window)
                found += _cells(hashes[np.unique(places)], cells)
            cells_hit, counts = np.unique(
                np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True
            )
            cuts = np.searchsorted(cells_hit, np.arange(0, 2 * cells + 1, _SLICE_CELLS))
            for part, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                if b > a:
                    yield _sketch_slice(part, cells_hit[a:b], counts[a:b])

    def _sketch_slice(part: int, hit: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        cells_ = (hit % np.uint64(_SLICE_CELLS)).astype("<u4")
        data = [np.append(cells_, cells_[counts > 1]).tobytes()]
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array(data)], names)

    def merge(parts: pa.Table) -> pa.Table:
        counts = np.zeros(_SLICE_CELLS, dtype=np.uint8)
        for data in parts["cells"]:
            hit = np.bincount(np.frombuffer(data.as_py(), "<u4"), minlength=_SLICE_CELLS)
            counts = np.minimum(counts + np.minimum(hit, 2), 2).astype(np.uint8)
        return pa.table([parts["part"][:1], pa.array([np.packbits(counts == 2).tobytes()])], names)

    names = ["part", "cells"]
    kind = "part int, cells binary"
    merged = texts.mapInArrow(sketch, kind).groupBy("part").applyInArrow(merge, kind)
    bits = np.zeros(max(2 * cells, _SLICE_CELLS) // 8, dtype=np.uint8)
    for row in merged.collect():
        start = row["part"] * _SLICE_CELLS // 8
        bits[start : start + _SLICE_CELLS // 8] = np.frombuffer(row["cells"], dtype=np.uint8)
    return bits


def _dealt_windows(keyed: DataFrame, window: int, size: int, shards: int) -> DataFrame:
    """Windows that the sketch estimates to repeat, in packed parts of bounded size.

    A window whose repeat is still open goes to the part of its hash, with its place. Places known to
    repeat go straight to the part of their row, so a passage that stands in very many texts is
    spread over all parts.
    """
    cells = min(MOST_CELLS, max(_SLICE_CELLS // 2, 1 << (size // 16).bit_length()))
    spark = keyed.sparkSession
    shared = spark.sparkContext.broadcast(_repeated_cells(keyed.select("text"), cells, window))

    def repeats(hashes: np.ndarray) -> np.ndarray:
        """Whether the sketch estimates two or more."""
        found = np.ones(len(hashes), dtype=bool)
        for own in _cells(hashes, cells):
            bit = np.uint8(128) >> (own & np.uint64(7)).astype(np.uint8)
            found &= (shared.value[own >> np.uint64(3)] & bit) > 0
        return found

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told = np.zeros((_REMEMBERED, 3), dtype=np.uint64)
        for batch in batches:
            for a, b in slices(batch.column(1)):
                words = find_words(batch.column(1)[a:b], BLANK_SEPARATED)
                starts, places, hashes = _anchors(words, window)
                starts = starts[repeats(hashes)[places]] if len(starts) else starts
                if not len(starts):
                    continue
                keys = np.stack([grams(words.hashes(f), window)[starts] for f in (0, 1)], axis=1)
                owner = np.searchsorted(words.bounds, starts, side="right") - 1
                rows = batch.column(0)[a:b].to_numpy()[owner]
                starts = (starts - words.bounds[owner]).astype("<i4")
                yield from _known_apart(keys, rows, starts, told, shards)

    return keyed.select("row", "text").mapInArrow(candidates, _PLACES)


def _known_apart(
    keys: np.ndarray, rows: np.ndarray, starts: np.ndarray, told: np.ndarray, shards: int
) -> Iterator[pa.RecordBatch]:
    """Deal out windows by hash, and places already known to repeat by row, in parts from ``shards`` on.

    ``told`` remembers windows that the task has sent by hash, and whether a copy without a place was
    among them. One such copy is enough to tell places elsewhere that the window repeats. A window
    that another one has displaced from ``told`` is sent again, which changes no result.
    """
    order = np.lexsort((keys[:, 1], keys[:, 0]))
    keys, rows, starts = keys[order], rows[order], starts[order]
    again, first = _repeats(keys)
    cells = (keys[:, 1] % np.uint64(len(told))).astype(np.int64)
    before = (told[cells, :2] == keys).all(axis=1)
    known = again | before
    sent = first & ~(before & (told[cells, 2] > 0))
    told[cells] = np.column_stack([keys, known.astype(np.uint64)])
    places = np.where(known, -1, starts).astype("<i4")
    part = (keys[:, 0] % np.uint64(shards)).astype(np.int64)
    yield _by_part(_PLACE_NAMES, part[sent], keys[sent], rows[sent], places[sent])
    rows, starts = rows[known], starts[known]
    yield _by_part(_PLACE_NAMES, shards + rows % shards, keys[:0], rows, starts)


def _by_part(names: list[str], part: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """A packed row for each part; columns without entries stay empty."""
    order = np.argsort(part, kind="stable")
    part, columns = part[order], [x[order] if len(x) else x for x in columns]
    cuts = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
    runs = list(zip(cuts, cuts[1:], strict=False))
    data = [pa.array([x[a:b].tobytes() for a, b in runs], pa.binary()) for x in columns]
    return pa.RecordBatch.from_arrays([pa.array(part[cuts[:-1]], pa.int32()), *data], names)


def _repeated_windows(keyed: DataFrame, window: int) -> DataFrame:
    """Starts of the windows of each row that also stand elsewhere; rows without any are left out."""
    size = keyed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // (8 * _SHARD_WINDOWS) + 1

    def settle(parts: pa.Table) -> pa.Table:
        keys, rows, starts = (
            np.concatenate([np.frombuffer(x.as_py(), kind) for x in parts[name]])
            for name, kind in zip(_PLACE_NAMES[1:], ("<u8", "<i8", "<i4"), strict=True)
        )
        if len(keys):
            keys = keys.reshape(-1, 2)
            order = np.lexsort((keys[:, 1], keys[:, 0]))
            again, _ = _repeats(keys[order])
            chosen = order[again]
            chosen = chosen[starts[chosen] >= 0]
            rows, starts = rows[chosen], starts[chosen]
        return pa.Table.from_batches([_by_part(_BUCKETS, rows % shards, rows, starts)])

    def by_row(parts: pa.Table) -> pa.Table:
        rows, starts = (
            np.concatenate([np.frombuffer(x.as_py(), kind) for x in parts[name]])
            for name, kind in (("rows", "<i8"), ("starts", "<i4"))
        )
        order = np.argsort(rows, kind="stable")
        rows, starts = rows[order], starts[order]
        cuts = np.append(0, np.flatnonzero(np.diff(rows)) + 1)
        lists = pa.array(np.append(cuts, len(rows)).astype(np.int32))
        return pa.table([rows[cuts], pa.ListArray.from_arrays(lists, pa.array(starts))], ["row", "starts"])

    dealt = _dealt_windows(keyed, window, size, shards)
    settled = dealt.groupBy("part").applyInArrow(settle, "bucket int, rows binary, starts binary")
    return settled.groupBy("bucket").applyInArrow(by_row, "row long, starts array<int>")


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of sorted keys: which occur more than once, and which are the first of their kind."""
    first = np.ones(len(keys), dtype=bool)
    first[1:] = (keys[1:] != keys[:-1]).any(axis=1)
    return ~(first & np.append(first[1:], True)), first


def _kept_words(text: Column, starts: Column, window: int) -> Column:
    @F.arrow_udf("kept string, n_words long, n_removed long")
    def keep(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, lists in batches:
            rows = []
            for text, own in zip(texts, lists, strict=True):
                words = (text.as_py() or "").encode().split()
                gone = np.zeros(len(words) + 1, dtype=np.int64)
                if own.is_valid:
                    found = own.values.to_numpy()
                    np.add.at(gone, found, 1)
                    np.add.at(gone, found + window, -1)
                left = np.cumsum(gone)[:-1] == 0
                kept = [word for word, stays in zip(words, left.tolist(), strict=True) if stays]
                rows.append((b" ".join(kept).decode(), len(words), len(words) - len(kept)))
            columns = list(zip(*rows, strict=True)) or [[]] * 3
            kinds = [pa.string(), pa.int64(), pa.int64()]
            yield pa.StructArray.from_arrays(
                [pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)],
                ["kept", "n_words", "n_removed"],
            )

    return keep(text, starts)


def without_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW
) -> DataFrame:
    """Remove each word covered by a run of ``window`` words that also starts anywhere else.

    Words are runs of anything but ASCII white space, compared as they stand. Windows are judged on
    the input, not on what is left, so every copy goes, the first one too. Returns, for each row of
    ``docs``, the id, ``kept`` (the words left, joined by one space), ``n_words`` and ``n_removed``.
    NULL and empty texts have no words and leave an empty text.
    """
    keyed = docs.select(
        F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row"), F.col(text_col).alias("text")
    )
    found = keyed.join(_repeated_windows(keyed, window), "row", "left")
    result = _kept_words(F.col("text"), F.col("starts"), window)
    return found.select(F.col("id").alias(id_col), result.alias("result")).select(id_col, "result.*")
