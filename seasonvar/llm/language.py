"""Tell a text's language with interpolated Kneser-Ney character models.

Each language has a model of the characters within words, learnt from labelled texts. The models
share one sorted array of n-gram hashes, with a column of probabilities for each language. A text
gets the language under which its characters have the lowest mean surprise (cross-entropy, in bits
a character). A text that surprises even its best model more than known texts of that length do is
rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonvar.llm.words import by_distinct_word, byte_classes, find_words, mix, slices

UNKNOWN = "und"
SAMPLED_TEXTS = 600
"""Labelled texts of each language, on average, that a model is learnt from."""

REJECTED_SHARE = 0.0005
"""Share of known texts that calibration may leave above the rejection limit."""

_MARGIN = 1.15
"""How much more surprising than the hundredth most surprising known text a long text may be."""

_START, _END = "\x02", "\x03"
_ORDER = 4
_LETTERS = byte_classes(bytes([*range(0x00, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
_RESULT = "lang string, score double, bits double, accepted boolean"


def _gram_hashes(codes: np.ndarray, order: int) -> np.ndarray:
    """Hashes of the ``order`` characters that end at each position (wrapping at the front)."""
    total = np.zeros(len(codes), dtype=np.uint64)
    for back in range(order - 1, -1, -1):
        total = total * np.uint64(0x9E3779B97F4A7C15) + np.roll(codes, back) + np.uint64(1)
    return mix(total + np.uint64(order))


def _codes(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le"), dtype="<u4").astype(np.uint64)


@dataclass
class LanguageModels:
    """Character models of several languages.

    ``keys`` are the sorted hashes of all n-grams. ``seen`` is the discounted share of the n-gram
    after its context and ``rest`` the weight that the n-gram, as a context, leaves to shorter
    ones; both have a column for each language. ``usual`` and ``spread`` set the rejection limit.
    """

    languages: list[str]
    keys: np.ndarray
    seen: np.ndarray
    rest: np.ndarray
    characters: int
    usual: float = np.inf
    spread: float = 0.0

    @classmethod
    def learn(cls, grams: dict[str, dict[str, int]]) -> LanguageModels:
        """Models from the counts of n-grams of the full order, by language."""
        languages = sorted(grams)
        tables: dict[str, np.ndarray] = {}
        characters = len({gram[-1] for own in grams.values() for gram in own}) or 1
        for column, language in enumerate(languages):
            counts = grams[language]
            for order in range(_ORDER, 0, -1):
                once = sum(count == 1 for count in counts.values())
                twice = sum(count == 2 for count in counts.values())
                discount = once / (once + 2 * twice) if once and twice else 0.5
                totals: dict[str, int] = {}
                followers: dict[str, int] = {}
                shorter: dict[str, int] = {}
                for gram, count in counts.items():
                    totals[gram[:-1]] = totals.get(gram[:-1], 0) + count
                    followers[gram[:-1]] = followers.get(gram[:-1], 0) + 1
                    shorter[gram[1:]] = shorter.get(gram[1:], 0) + 1
                for gram, count in counts.items():
                    row = tables.setdefault(gram, _blank(len(languages)))
                    row[0, column] = (count - discount) / totals[gram[:-1]]
                for context, total in totals.items():
                    row = tables.setdefault(context, _blank(len(languages)))
                    row[1, column] = discount * followers[context] / total
                # Shorter n-grams count in how many contexts they appear, not how often.
                counts = shorter
        hashes = np.array(
            [_gram_hashes(_codes([gram]), len(gram))[-1] if gram else 0 for gram in tables],
            dtype=np.uint64,
        )
        order_ = np.argsort(hashes)
        values = np.array(list(tables.values())).reshape(-1, 2, len(languages))[order_]
        return cls(languages, hashes[order_], values[:, 0], values[:, 1], characters)

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        rows = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[rows] == hashes, rows, -1)

    def word_bits(self, words: list[str]) -> list[bytes]:
        """For each word, its surprise in bits under each language, and its length last, as doubles.

        A word without a letter has length 0.
        """
        padded = [_START * (_ORDER - 1) + word.lower() + _END for word in words]
        codes = _codes(padded)
        sizes = np.array([len(word) for word in padded])
        seen = np.vstack([self.seen, np.zeros(len(self.languages))])
        rest = np.vstack([self.rest, np.ones(len(self.languages))])
        context = np.full(len(codes), np.searchsorted(self.keys, np.uint64(0)))
        chance = np.full((len(codes), len(self.languages)), 1 / self.characters)
        for order in range(1, _ORDER + 1):
            rows = self._rows(_gram_hashes(codes, order))
            chance = seen[rows] + rest[context] * chance
            context = np.roll(rows, 1)
        bits = -np.log2(chance)
        starts = np.cumsum(sizes) - sizes
        for pad in range(_ORDER - 1):
            bits[starts + pad] = 0
        totals = np.add.reduceat(bits, starts, axis=0)
        lengths = [
            len(word) + 1 if any(map(str.isalpha, word)) else 0 for word in words
        ]
        data = np.column_stack([totals, lengths]).tobytes()
        size = len(data) // len(words)
        return [data[start : start + size] for start in range(0, len(data), size)]

    def judge(self, texts: pa.Array, kept: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Bits a character of each text under each language, and the characters counted."""
        words = find_words(texts, _LETTERS)
        results, places = by_distinct_word(words, self.word_bits, kept)
        totals = np.zeros((len(words.starts) + 1, len(self.languages) + 1))
        if results:
            table = np.frombuffer(b"".join(results)).reshape(len(results), -1).copy()
            table[table[:, -1] == 0] = 0
            np.cumsum(table[places], axis=0, out=totals[1:])
        own = totals[words.bounds[1:]] - totals[words.bounds[:-1]]
        return own[:, :-1] / np.maximum(own[:, -1:], 1), np.rint(own[:, -1])

    def results(self, texts: pa.Array, kept: dict[int, bytes]) -> pa.StructArray:
        if self.languages:
            bits, lengths = self.judge(texts, kept)
        else:
            bits, lengths = np.zeros((len(texts), 1)), np.zeros(len(texts))
        best = bits.argmin(axis=1)
        lowest = bits.min(axis=1)
        known = lengths > 0
        # Chance of the best language if every text had ten characters' worth of evidence.
        score = 1 / np.exp2(10 * (lowest[:, None] - bits)).sum(axis=1)
        limit = self.usual + self.spread / np.sqrt(np.maximum(lengths, 1))
        names = np.array([*self.languages, UNKNOWN], dtype=object)
        return pa.StructArray.from_arrays(
            [
                pa.array(names[np.where(known, best, -1)], pa.string()),
                pa.array(np.where(known, score, 0.0)),
                pa.array(np.where(known, lowest, 0.0), mask=~known),
                pa.array(known & (lowest <= limit)),
            ],
            ["lang", "score", "bits", "accepted"],
        )


def _blank(languages: int) -> np.ndarray:
    """Nothing seen, and all weight left to shorter n-grams."""
    return np.array([np.zeros(languages), np.ones(languages)])


def learn_languages(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sampled: int = SAMPLED_TEXTS,
) -> LanguageModels:
    """Learn a model for each language from whole labelled texts.

    About ``sampled`` texts of each language are used, chosen by a hash of their id, so the model's
    size does not grow with the table; a fifth of them only calibrate the rejection limit. Rows
    with a NULL text or language are left out. Without any labelled text every text is unknown.
    """
    rows = labelled.select(
        F.xxhash64(F.col(id_col)).alias("draw"),
        F.col(text_col).alias("text"),
        F.col(lang_col).cast("string").alias("lang"),
    ).where("text is not null and lang is not null")
    counts = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not counts:
        none = np.zeros((0, 0))
        return LanguageModels([], np.zeros(0, dtype=np.uint64), none, none, 1)
    share = F.create_map(
        *(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sampled / n)))
    )
    chosen = rows.where(F.pmod("draw", F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)
    chosen = chosen.withColumn("calibrates", F.pmod(F.shiftright("draw", 32), F.lit(5)) == 0)

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(1).to_pylist()
            counts: dict[tuple[str, str], int] = {}
            for lang, text in zip(langs, batch.column(0), strict=True):
                words = find_words(pa.array([text.as_py()]), _LETTERS)
                for word in words.texts(np.arange(len(words.starts))):
                    padded = _START * (_ORDER - 1) + word.lower() + _END
                    for end in range(_ORDER, len(padded) + 1):
                        key = lang, padded[end - _ORDER : end]
                        counts[key] = counts.get(key, 0) + 1
            yield pa.RecordBatch.from_pylist(
                [{"lang": lang, "gram": gram, "n": n} for (lang, gram), n in counts.items()],
                schema=pa.schema([("lang", pa.string()), ("gram", pa.string()), ("n", pa.int64())]),
            )

    learning = chosen.where("not calibrates").select("text", "lang")
    found = learning.mapInArrow(count_grams, "lang string, gram string, n long")
    grams: dict[str, dict[str, int]] = {}
    for row in found.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toLocalIterator():
        grams.setdefault(row["lang"], {})[row["gram"]] = row["n"]
    models = LanguageModels.learn(grams)
    if models.languages:
        _calibrate(models, chosen.where("calibrates").select("text"))
    return models


def _calibrate(models: LanguageModels, texts: DataFrame) -> None:
    """Set the limit so that nearly all known texts, short and long, stay below it."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits, lengths = models.judge(batch.column(0), {})
            yield pa.RecordBatch.from_arrays(
                [pa.array(bits.min(axis=1)), pa.array(lengths)], ["bits", "length"]
            )

    rows = texts.mapInArrow(measure, "bits double, length double").where("length > 0").collect()
    if rows:
        bits, lengths = np.array(rows, dtype=float).T
        models.usual = float(np.quantile(bits, 0.99)) * _MARGIN
        above = (bits - models.usual) * np.sqrt(lengths)
        models.spread = float(max(np.quantile(above, 1 - REJECTED_SHARE), 0) * 1.5 + 10)


def language_of(text: Column | str, models: LanguageModels) -> Column:
    """The language of each whole text: a struct of

    - ``lang``: the language with the lowest bits a character, ``und`` for a NULL text or one
      without letters; the alphabetically first of equals;
    - ``score``: from 0 to 1, how far that language is ahead of the others;
    - ``bits``: its bits a character, NULL without letters;
    - ``accepted``: whether the text is no more surprising than known texts of its length.
    """

    @F.arrow_udf(_RESULT)
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kept: dict[int, bytes] = {}
        for texts in batches:
            for a, b in slices(texts):
                yield models.results(texts[a:b], kept)

    return judge(text)
