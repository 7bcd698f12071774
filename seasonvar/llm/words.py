"""Vectorised word hashing over whole Arrow text columns.

Texts are hashed as UTF-8 bytes without a Python loop over characters or words. A byte class
table says which bytes belong to words, so every byte from 0x80 on (any character outside ASCII)
falls on one side. Equal words get equal 64-bit hashes everywhere, in every task and session.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
"""Text handled at a time: bounds the working arrays to about 50 times this many bytes."""

_U64 = np.uint64
_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> _U64(27))) * _U64(0x94D049BB133111EB)
    return values ^ (values >> _U64(31))


def byte_classes(separators: bytes) -> np.ndarray:
    """A table of 256 flags: True for bytes that belong to words."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


BLANKS = bytes([0x20, *range(0x09, 0x0E)])
BLANK_SEPARATED = byte_classes(BLANKS)
"""Words are runs of anything but space, tab, line feed, vertical tab, form feed and return."""

ALPHANUMERIC = byte_classes(
    bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
)
"""Words are runs of ASCII letters, digits and any character outside ASCII."""


WORD_THEN_MARK = (
    ~byte_classes(bytes([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)])),
    ~byte_classes(bytes(c for c in range(0x21, 0x7F) if not chr(c).isalnum() and c not in b"'|")),
)
"""ASCII letters and digits, and the marks that tokenizers always part from one before them: all
ASCII punctuation but the apostrophe (as in "it's") and the bar inside names of special tokens."""


def _letter_values(lower: bool, family: int) -> np.ndarray:
    codes = np.arange(256, dtype=_U64)
    if lower:
        codes[ord("A") : ord("Z") + 1] += _U64(32)
    return mix((codes + _U64(1)) * _U64(_MULTIPLIERS[family]))


_VALUES = {(lower, f): _letter_values(lower, f) for lower in (False, True) for f in (0, 1)}


def _power_table(size: int, family: int) -> np.ndarray:
    steps = np.full(size, _MULTIPLIERS[family], dtype=_U64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


@dataclass(frozen=True)
class Words:
    """The words of some texts, one after another.

    ``bounds[i]:bounds[i + 1]`` are the words of text i; ``starts`` and ``ends`` are byte positions
    in ``data``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    lower: bool

    def hashes(self, family: int = 0) -> np.ndarray:
        """A 64-bit hash of each word; families are independent of each other."""
        if not len(self.starts):
            return np.zeros(0, dtype=_U64)
        first = self.starts[0]
        data = self.data[first : self.ends[-1]]
        # Each byte's place in its word. Bytes between words count for none of them.
        places = np.arange(len(data)) - np.repeat(self.starts - first, np.diff(self.starts, append=self.ends[-1]))
        longest = int((self.ends - self.starts).max())
        powers = _power_table(longest, family)[np.minimum(places, longest - 1)]
        sums = np.zeros(len(data) + 1, dtype=_U64)
        np.cumsum(_VALUES[self.lower, family][data] * powers, out=sums[1:])
        return mix(sums[self.ends - first] - sums[self.starts - first])

    def texts(self, which: np.ndarray) -> list[str]:
        """The chosen words as they stand."""
        data = self.data.tobytes()
        ends = self.ends[which].tolist()
        return [data[a:b].decode() for a, b in zip(self.starts[which].tolist(), ends, strict=True)]


KEPT_WORDS = 200_000
"""Results by word that a task remembers. More distinct words only cost time, never memory."""

_NEW_WORDS = 4_096
"""Words that are computed together."""


def by_distinct_word[T](
    words: Words, compute: Callable[[list[str]], list[T]], kept: dict[int, T], most: int = KEPT_WORDS
) -> tuple[list[T], np.ndarray]:
    """Compute something once for each distinct word.

    Returns the results and, for each word, the position of its result. ``kept`` carries results
    over from one call to the next; it is emptied before it outgrows ``most``.
    """
    keys, first, places = np.unique(words.hashes(), return_index=True, return_inverse=True)
    if len(kept) > most:
        kept.clear()
    names = keys.tolist()
    new = np.array([n for n, key in enumerate(names) if key not in kept], dtype=np.int64)
    for start in range(0, len(new), _NEW_WORDS):
        some = new[start : start + _NEW_WORDS]
        kept.update(zip(keys[some].tolist(), compute(words.texts(first[some])), strict=True))
    return [kept[key] for key in names], places


def codes_by_word(
    words: Words, encode: Callable[[list[str]], list[bytes]], kept: dict[int, bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """All 32-bit codes of some texts, put together from their words' codes, and where each text's
    begin (and the last one's end)."""
    codes, places = by_distinct_word(words, encode, kept)
    sizes = np.array([len(code) for code in codes], dtype=np.int64) // 4
    starts = (np.cumsum(sizes) - sizes)[places]
    sizes = sizes[places]
    ends = np.append(0, np.cumsum(sizes))
    flat = np.frombuffer(b"".join(codes), dtype="<u4")
    return flat[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])], ends[words.bounds]


def give_back_memory() -> None:
    """Return freed memory to the system. Spark keeps Python workers, so it would stay with idle ones.

    NumPy's arrays come from the C library, which only gives memory back on request (glibc's
    ``malloc_trim``; other libraries have no such call).
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.pythonapi, "malloc_trim", None)
    if trim:
        trim(0)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a text column into (first, last) row ranges of about ``limit`` bytes, no row split.

    What the work on a column took up is given back before and after it.
    """
    give_back_memory()
    sizes = np.diff(text_offsets(texts))
    first = held = 0
    for row, size in enumerate(sizes.tolist()):
        if held and held + size > limit:
            yield first, row
            first, held = row, 0
        held += size
    if first < len(sizes):
        yield first, len(sizes)
    give_back_memory()


def text_offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    whole = np.frombuffer(texts.buffers()[1], dtype=kind)
    return whole[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


def find_words(
    texts: pa.Array,
    classes: np.ndarray,
    lower: bool = False,
    cut: tuple[np.ndarray, np.ndarray] | None = None,
) -> Words:
    """The words of each text. NULL and empty texts have none; ``lower`` folds A-Z only.

    ``cut`` holds two byte tables; a word also ends between a byte of the first and one of the
    second.
    """
    texts = texts.fill_null("")
    if not len(texts):
        none = np.zeros(0, dtype=np.int64)
        return Words(np.zeros(0, np.uint8), none, none, np.zeros(1, np.int64), lower)
    offsets = text_offsets(texts)
    held = texts.buffers()[2]
    data = np.frombuffer(held, dtype=np.uint8) if held else np.zeros(0, np.uint8)
    data = data[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = classes[data]
    first = inside[1:] & ~inside[:-1]
    last = inside[:-1] & ~inside[1:]
    # A word also ends and begins where one text ends and the next begins.
    joints = offsets[1:-1]
    joints = joints[inside[joints] & inside[joints + 1]]
    first[joints] = True
    last[joints] = True
    if cut:
        between = 1 + np.flatnonzero(cut[0][data[:-1]] & cut[1][data[1:]])
        first[between] = True
        last[between] = True
    starts = np.flatnonzero(first)
    return Words(data, starts, np.flatnonzero(last), np.searchsorted(starts, offsets), lower)


def cut_texts(texts: pa.Array, begins: Callable[[np.ndarray], np.ndarray]) -> Words:
    """Cut each text into parts that leave nothing out.

    ``begins`` gets the bytes of all texts and tells before which of them to cut.
    """
    texts = texts.fill_null("")
    offsets = text_offsets(texts) if len(texts) else np.zeros(1, dtype=np.int64)
    held = texts.buffers()[2]
    data = np.frombuffer(held, dtype=np.uint8) if held else np.zeros(0, np.uint8)
    data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    first = np.append(begins(data), False)
    first[offsets] = True
    first[-1] = False
    starts = np.flatnonzero(first)
    ends = np.append(starts[1:], len(data))[: len(starts)]
    return Words(data, starts, ends, np.searchsorted(starts, offsets), False)


def grams(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive words, by the position of the first.

    Runs over text borders: callers leave out positions whose last word is another text's.
    """
    if len(words) < size:
        return np.zeros(0, dtype=_U64)
    base = _MULTIPLIERS[1]
    total, done = np.zeros(len(words) - size + 1, dtype=_U64), 0
    block, width = words, 1
    while True:
        if size & width:
            part = block[done : done + len(total)]
            total = total * _U64(pow(base, width, 1 << 64)) + part
            done += width
        if done == size:
            return mix(total)
        block = block[:-width] * _U64(pow(base, width, 1 << 64)) + block[width:]
        width *= 2


def gram_starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """Positions at which ``size`` words of one text begin, over all texts."""
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    first = np.repeat(bounds[:-1] - (np.cumsum(counts) - counts), counts)
    return first + np.arange(len(first))
