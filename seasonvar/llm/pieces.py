"""Byte-pair encoding and decoding with a SentencePiece model, many words at a time.

The pieces of a text do not depend on its other words: no piece of such a model holds a word
separator behind another character. So every distinct word of a batch is encoded once, all of
them together, in rounds over flat numpy symbol arrays: look up the merge rank of every pair of
neighbours, take the minimum per word, merge the leftmost pairs of that rank in all words at
once, close the gaps, and go on until no word has a pair left. Ids equal those of the
``sentencepiece`` library without sampling and without begin or end ids.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from seasonvar.llm.words import WORD_THEN_MARK, codes_by_word, cut_texts, slices

SPACE = "▁"
"""The character that stands for a space inside pieces."""

_NONE = np.int64(1) << 40
_DECODED_IDS = 1 << 19


class PieceTexts:
    """The text of each piece of a SentencePiece BPE model with byte fallback."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        ordinary, self.surfaces, byte_ids = {}, [], np.zeros(256, dtype=np.int32)
        for i in range(size):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                byte_ids[int(piece[1:-1], 16)] = i
                self.surfaces.append(bytes([int(piece[1:-1], 16)]))
            elif library.is_unknown(i):
                self.surfaces.append(" ⁇ ".encode())
            elif library.is_control(i):
                self.surfaces.append(b"")
            else:
                ordinary[piece] = i
                self.surfaces.append(piece.replace(SPACE, " ").encode())
        self.byte_ids, self.ordinary = byte_ids, ordinary
        self.scores = {i: library.get_score(i) for i in ordinary.values()}
        self.surface_bytes = np.frombuffer(b"".join(self.surfaces), dtype=np.uint8)
        self.surface_sizes = np.array([len(surface) for surface in self.surfaces])
        self.surface_starts = np.cumsum(self.surface_sizes) - self.surface_sizes
        self.spaced = np.zeros(size, dtype=np.int64)
        self.spaced[[i for piece, i in ordinary.items() if piece[0] == SPACE]] = 1

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The texts of some lists of ids, as the library decodes them."""
        sizes = self.surface_sizes[ids]
        ends = np.append(0, np.cumsum(sizes))
        places = np.repeat(self.surface_starts[ids] - ends[:-1], sizes) + np.arange(ends[-1])
        data = self.surface_bytes[places].tobytes()
        filled = np.flatnonzero(np.diff(bounds))
        starts = ends[bounds[:-1]]
        starts[filled] += self.spaced[ids[bounds[filled]]]
        return [
            data[a:b].decode("utf-8", "each_bad_byte")
            for a, b in zip(starts.tolist(), ends[bounds[1:]].tolist(), strict=True)
        ]


class PieceTable(PieceTexts):
    """The merge rules of such a model, too."""

    def __init__(self, model: bytes):
        super().__init__(model)
        self.kept: dict[int, bytes] = {}
        ordinary, size = self.ordinary, len(self.surfaces)
        if any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in ordinary):
            raise ValueError("the model has pieces that reach over a word separator")
        self.apart = np.zeros((256, 256), dtype=bool)
        self.apart[:128, :128] = WORD_THEN_MARK[0][:128, None] & WORD_THEN_MARK[1][:128]
        for a, b in {pair for piece in ordinary for pair in zip(piece, piece[1:], strict=False)}:
            if ord(a) < 128 and ord(b) < 128:
                self.apart[ord(a), ord(b)] = False
        # Symbols: every piece, and every character of a piece that is no piece itself.
        symbols = dict(ordinary)
        for piece in ordinary:
            for char in piece:
                symbols.setdefault(char, size + len(symbols))
        self.count = size + len(symbols) + 1
        self.pieces = size
        self.of_char = np.full(0x110000, -1, dtype=np.int32)
        self.char_of = np.zeros(self.count, dtype=np.int64)
        for text, symbol in symbols.items():
            if len(text) == 1:
                self.of_char[ord(text)] = symbol
                self.char_of[symbol] = ord(text)
        scores = self.scores
        places = {score: n for n, score in enumerate(sorted(set(scores.values()), reverse=True))}
        pairs = [
            (symbols[piece[:cut]] * self.count + symbols[piece[cut:]], places[scores[i]], i)
            for piece, i in ordinary.items()
            for cut in range(1, len(piece))
            if piece[:cut] in symbols and piece[cut:] in symbols
        ]
        table = np.array(sorted(pairs), dtype=np.int64).reshape(-1, 3)
        self.ranks, self.merged = np.append(table[:, 1], _NONE), np.append(table[:, 2], -1)
        self._index(table[:, 0])

    def _index(self, keys: np.ndarray) -> None:
        """Place the pairs in hash tables; those whose slot is taken go to the next table."""
        self.keys = np.append(keys, -2)
        self.tables, left = [], np.arange(len(keys))
        while len(left):
            factor = np.int64(0x9E3779B97F4A7C15 + 2 * len(self.tables) - (1 << 64))
            slots = (keys[left] * factor) >> 44 & 0xFFFFF
            _, first = np.unique(slots, return_index=True)
            rows = np.full(1 << 20, len(keys), dtype=np.int32)
            rows[slots[first]] = left[first]
            self.tables.append((factor, rows))
            left = np.delete(left, first)

    def pair_rows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rule for each pair of neighbours; the last row stands for none."""
        keys = np.where((left < 0) | (right < 0), -1, left * self.count + right)
        found = np.full(len(keys), len(self.ranks) - 1)
        for factor, table in self.tables:
            rows = table[(keys * factor) >> 44 & 0xFFFFF]
            hit = self.keys[rows] == keys
            found[hit] = rows[hit]
        return found

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as little-endian 32-bit integers. No word may be empty."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        symbols = self.of_char[codes].astype(np.int64)
        # A character outside all pieces never merges; it is kept as a negative number.
        symbols = np.where(symbols < 0, -1 - codes, symbols)
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        # The merge rule of each symbol and the next one of its word.
        rules = self.pair_rows(symbols, np.append(symbols[1:], -1))
        rules[np.flatnonzero(np.diff(owner, append=-1))] = len(self.ranks) - 1
        done = []
        while len(symbols):
            ranks = self.ranks[rules]
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(starts, append=len(symbols))
            best = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            ended = best == _NONE
            if ended.any():
                done.append((owner[ended], symbols[ended]))
                symbols, owner, rules, ranks, best = (
                    x[~ended] for x in (symbols, owner, rules, ranks, best)
                )
            if len(symbols):
                symbols, owner, rules = self._merge(symbols, owner, rules, ranks == best)
        if not done:
            return []
        owner, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(owner, kind="stable")
        return self._ids(owner[order], symbols[order], len(words))

    def _merge(
        self, symbols: np.ndarray, owner: np.ndarray, rules: np.ndarray, best: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """One round: merge the pairs of the best rank in each word, leftmost first.

        Merging one pair at a time could open a better pair before the next one is reached. In a
        word where that happens only the leftmost pair is merged in this round.
        """
        take = np.flatnonzero(best)
        # Of overlapping pairs (as in "aaa") every second one is merged.
        places = np.arange(len(take))
        run = np.maximum.accumulate(np.where(np.diff(take, prepend=-2) > 1, places, 0))
        take = take[(places - run) % 2 == 0]
        made, own = self.merged[rules[take]], owner[take]
        right = np.minimum(take + 2, len(symbols) - 1)
        after = np.where((right == take + 2) & (owner[right] == own), symbols[right], -1)
        left = take - 1
        inside = (left >= 0) & (owner[left] == own)
        before = np.where(inside, symbols[left], -1)
        # The left neighbour may have been merged in this round too.
        joined = inside & (np.diff(take, prepend=-2) == 2)
        before[joined] = made[np.flatnonzero(joined) - 1]
        left = left - joined
        left_rules, right_rules = self.pair_rows(before, made), self.pair_rows(made, after)
        rank = self.ranks[rules[take]]
        better = (self.ranks[left_rules] < rank) | (self.ranks[right_rules] < rank)
        if better.any():
            alone = (np.diff(own, prepend=-1) != 0) | ~np.isin(own, own[better])
            take, made, left, inside, left_rules, right_rules = (
                x[alone] for x in (take, made, left, inside, left_rules, right_rules)
            )
        symbols[take], rules[take] = made, right_rules
        rules[left[inside]] = left_rules[inside]
        keep = np.ones(len(symbols), dtype=bool)
        keep[take + 1] = False
        return symbols[keep], owner[keep], rules[keep]

    def _ids(self, owner: np.ndarray, symbols: np.ndarray, words: int) -> list[bytes]:
        foreign = np.flatnonzero((symbols < 0) | (symbols >= self.pieces))
        if len(foreign):
            codes = symbols[foreign]
            codes = np.where(codes < 0, -1 - codes, self.char_of[np.maximum(codes, 0)])
            sizes = np.ones(len(symbols), dtype=np.int64)
            sizes[foreign] += (codes >= 0x80).astype(int) + (codes >= 0x800) + (codes >= 0x10000)
            other = np.zeros(len(symbols), dtype=bool)
            other[foreign] = True
            owner, symbols, other = (np.repeat(x, sizes) for x in (owner, symbols, other))
            text = codes.astype("<u4").tobytes().decode("utf-32-le")
            symbols[other] = self.byte_ids[np.frombuffer(text.encode(), dtype=np.uint8)]
        data = symbols.astype("<i4").tobytes()
        ends = (np.cumsum(np.bincount(owner, minlength=words)) * 4).tolist()
        return [data[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Before runs of spaces, around line feeds, and between bytes that no piece joins."""
        begins = data == ord("\n")
        before, after = data[:-1], data[1:]
        begins[1:] |= before == ord("\n")
        # The character that stands for a space ends in 0x81.
        begins[1:] |= (after == ord(" ")) & (before != ord(" ")) & (before != 0x81)
        begins[1:] |= self.apart[before, after]
        return begins

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and where each text's begin (and the last one's end)."""
        texts = texts.fill_null("")
        led = pc.binary_join_element_wise(" ", texts, "")
        words = cut_texts(pc.if_else(pc.equal(texts, ""), texts, led), self._safe_cuts)

        def encode(parts: list[str]) -> list[bytes]:
            return self.encode_words([part.replace(" ", SPACE) for part in parts])

        return codes_by_word(words, encode, self.kept)


@lru_cache(maxsize=1)
def piece_table(model: bytes) -> PieceTable:
    """The table of a model, built once in each worker."""
    return PieceTable(model)


def _each_bad_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


def read_model(path: str) -> bytes:
    """The model file's bytes. They travel with the job, so executors need no copy of the file."""
    with open(path, "rb") as file:
        return file.read()


def _id_lists(ids: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.view("<i4")))


def _decoded(table: PieceTexts, ids: np.ndarray, bounds: np.ndarray) -> Iterator[pa.Array]:
    """The text of each list of ids, some lists at a time."""
    first = 0
    while first < len(bounds) - 1:
        last = int(np.searchsorted(bounds, bounds[first] + _DECODED_IDS, side="right")) - 1
        last = max(last, first + 1)
        own = bounds[first : last + 1]
        yield pa.array(table.decode(ids[own[0] : own[-1]], own - own[0]), pa.string())
        first = last


def piece_ids(text: Column | str, model: bytes) -> Column:
    """The ids (``array<int>``) of each whole text; NULL and empty texts have none."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = piece_table(model)
        for texts in batches:
            for a, b in slices(texts):
                yield _id_lists(*table.encode(texts[a:b]))

    return encode(text)


def piece_text(ids: Column | str, model: bytes) -> Column:
    """The text of each list of ids, as the library decodes it; NULL gives an empty text."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codecs.register_error("each_bad_byte", _each_bad_byte)
        table = PieceTexts(model)
        for lists in batches:
            bounds = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0)))
            yield from _decoded(table, lists.flatten().to_numpy(), bounds)

    return decode(ids)


def pieces_and_text(text: Column | str, model: bytes) -> Column:
    """``ids`` as from `piece_ids` and ``decoded`` as from `piece_text` on them, in one struct.

    One Python worker does both, so the ids are not sent out and in again between the two.
    """

    @F.arrow_udf("ids array<int>, decoded string")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codecs.register_error("each_bad_byte", _each_bad_byte)
        table = piece_table(model)
        for texts in batches:
            for a, b in slices(texts):
                ids, bounds = table.encode(texts[a:b])
                decoded = pa.concat_arrays(_decoded(table, ids, bounds))
                yield pa.StructArray.from_arrays([_id_lists(ids, bounds), decoded], ["ids", "decoded"])

    return encode_and_decode(text)
