"""License notices in texts, also misspelt or slightly reworded ones.

Texts are compared word by word: A-Z in lower case, one space for everything between words. A notice may
differ from its phrase by a few single characters. Cut into one part more than that, at least one
part stands unchanged, so only places with such a part can hold the notice. One pass over the text finds
them all, and a bounded-error match around each one settles whether the notice stands there, and with
how many edits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


@dataclass(frozen=True)
class Notice:
    """A phrase in lower-case words, the license it names, and the edits that it may have."""

    label: str
    phrase: str
    edits: int = 0

    @property
    def sought(self) -> str:
        """The phrase as it stands in a text: between spaces, which are part of the match."""
        return f" {self.phrase} "


NAMES = (
    Notice("mit", "mit license"),
    Notice("apache", "apache license"),
    Notice("gpl", "general public license"),
)
"""Names of licenses, to be met word by word."""

SENTENCES = (
    Notice("agpl", "gnu affero general public license", 3),
    Notice("apache", "licensed under the apache license version 2 0", 4),
    Notice("apache", "you may not use this file except in compliance with the license", 5),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", 8),
    Notice("bsd", "licensed under the bsd license", 2),
    Notice("cc", "this work is licensed under a creative commons", 4),
    Notice("cc", "licensed under cc by", 1),
    Notice("cc0", "dedicated to the public domain under cc0", 3),
    Notice("gpl", "licensed under the gnu general public license", 4),
    Notice("gpl", "this program is free software you can redistribute it and or modify it", 6),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose", 7),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("mit", "released under the mit license", 2),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 7),
    Notice("mpl", "subject to the terms of the mozilla public license", 4),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", 6),
)
"""Sentences that license texts and file headers are known by."""

FOUND = (
    "n_words long, score double, hits array<struct<"
    "label string, phrase string, word long, start long, end long, edits int>>"
)

_WORD = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else 0x20
    for c in range(256)
)


def parts(notice: Notice) -> list[tuple[int, str]]:
    """Cut a phrase into one part more than it may have edits, with the place of each."""
    text, count = notice.sought, notice.edits + 1
    cuts = [len(text) * n // count for n in range(count + 1)]
    return [(a, text[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


class NoticeFinder:
    """Finds notices in texts."""

    def __init__(self, notices: Sequence[Notice]):
        import ahocorasick
        import regex

        self.notices = list(notices)
        self.patterns = [
            regex.compile(f"(?b)(?:{regex.escape(n.sought, literal_spaces=True)}){{e<={n.edits}}}") for n in notices
        ]
        places: dict[str, list[tuple[int, int]]] = {}
        for which, notice in enumerate(self.notices):
            for at, part in parts(notice):
                places.setdefault(part, []).append((which, at))
        self.seeds = ahocorasick.Automaton()
        for part, found in places.items():
            self.seeds.add_word(part, (len(part), found))
        self.seeds.make_automaton()
        self.matched = lru_cache(maxsize=10_000)(self._matched)

    def _matched(self, which: int, window: str) -> tuple[int, int, int] | None:
        """Where the notice stands in a short piece of text, with its edits."""
        found = self.patterns[which].search(window)
        return found and (*found.span(), sum(found.fuzzy_counts))

    def _spans(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        tried = set()
        for last, (size, found) in self.seeds.iter(text):
            for which, at in found:
                notice = self.notices[which]
                first = last + 1 - size - at
                if (which, first) in tried:
                    continue
                tried.add((which, first))
                begin = max(0, first - notice.edits)
                match = self.matched(which, text[begin : first + len(notice.sought) + notice.edits])
                if match:
                    yield match[2], begin + match[0], begin + match[1], which

    def find(self, text: str) -> tuple[int, list[tuple[int, int, int, int]]]:
        """The number of words, and each notice as (first word, words, edits, notice).

        Of places of one notice that overlap, the one with the fewest edits counts, then the
        first; places without edits always count.
        """
        words = text.encode().translate(_WORD).split()
        plain = f" {b' '.join(words).decode()} "
        kept: list[tuple[int, int, int, int]] = []
        taken: dict[int, list[tuple[int, int]]] = {}
        for edits, start, end, which in sorted(set(self._spans(plain))) if words else ():
            others = taken.setdefault(which, [])
            # Neighbours may share the space between them.
            if edits and any(start < b - 1 and a < end - 1 for a, b in others):
                continue
            others.append((start, end))
            inner = plain[start:end].strip()
            if inner:
                at = plain.index(inner, start)
                first = plain.count(" ", 0, at + 1) - 1
                kept.append((first, 1 + inner.count(" "), edits, which))
        return len(words), sorted(kept)


@lru_cache(maxsize=4)
def _finder(notices: tuple[Notice, ...]) -> NoticeFinder:
    return NoticeFinder(notices)


def _word_places(text: str, wanted: set[int]) -> dict[int, tuple[int, int]]:
    """Start and end of the wanted words in a text, in characters."""
    import regex

    words = regex.finditer(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)
    return {n: word.span() for n, word in enumerate(words) if n in wanted}


def license_notices(text: Column | str, notices: Sequence[Notice] = NAMES + SENTENCES) -> Column:
    """License notices in each whole text.

    Returns ``n_words``; ``hits`` in the order of the text, each with its label and phrase, its first word
    (from 0), the characters it spans and its edits; and ``score``, the share of unchanged characters
    in the best hit, 0 without one. Words are runs of ASCII letters, digits and anything outside ASCII.
    NULL and empty texts have no words.
    """
    listed = tuple(notices)

    @pandas_udf(FOUND)
    def find(texts: pd.Series) -> pd.DataFrame:
        finder, found = _finder(listed), []
        for text in texts:
            n_words, hits = finder.find(text or "")
            ends = {n for first, size, _, _ in hits for n in (first, first + size - 1)}
            places = _word_places(text, ends) if hits else {}
            score = max((1 - edits / len(listed[which].phrase) for _, _, edits, which in hits), default=0.0)
            rows = [
                {
                    "label": listed[which].label, "phrase": listed[which].phrase, "word": first,
                    "start": places[first][0], "end": places[first + size - 1][1], "edits": edits,
                }
                for first, size, edits, which in hits
            ]
            found.append((n_words, score, rows))
        return pd.DataFrame(found, columns=["n_words", "score", "hits"])

    return find(F.col(text) if isinstance(text, str) else text)
