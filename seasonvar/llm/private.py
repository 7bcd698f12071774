"""Find personal data, and the terms that would give it away after it is removed.

Patterns find e-mail addresses, network addresses, card and phone numbers: the protected entities.
A word in the same text may still reveal one (a rare surname next to an address). How strongly it
does is estimated from the whole corpus: the information that the word gives about the entity, as
a share of all the information needed to name the entity. Words above a threshold are marked
wherever they stand, also in texts without the entity.

Every word of a text meets the entities in it at least once, so one meeting only counts if both stand
close together. Words that stand far apart must meet again in other texts.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonvar.llm.work import row_key, stored
from seasonvar.llm.words import Words, byte_classes, find_words, slices, text_offsets

KINDS = ("email", "ip", "card", "phone", "term")
DISCLOSURE = 0.95
"""Share of an entity's information from which a term counts as revealing it."""

PRIOR_TEXTS = 0.2
"""Weight, in texts, of the assumption that a term says nothing about an entity. It keeps chance
meetings in a few dozen texts from counting as evidence and fades as the corpus grows."""

BESIDE = 5
"""Words that may stand between a word and an entity that belong together. At twice that distance a single meeting
says nothing."""

FILTER_BITS = 1 << 29
"""Most bits of the filter that every task gets (64 MB). From some hundred million revealing terms on
it lets more words through to the exact join; results stay the same."""

SPANS = "array<struct<kind: string, start: int, end: int>>"

# A run is taken whole: no later start within it could match where the run does not.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SLICE_BITS = 19
_LETTERS = byte_classes(bytes([*range(0x00, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Entities by kind and position: leftmost matches that do not overlap within a kind."""
    found = []
    if "@" in text:
        found += [("email", *m.span()) for m in _EMAIL.finditer(text) if m[1]]
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(part) < 4 and int(part or 0) <= 255 for part in parts):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [
            ("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15
        ]
    return found


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
_PLACE = pa.struct([("term", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])


def _structs(rows: list[list[tuple]], kind: pa.DataType) -> pa.ListArray:
    columns = list(zip(*(row for own in rows for row in own), strict=True)) or [[]] * len(list(kind))
    values = pa.StructArray.from_arrays(
        [pa.array(x, field.type) for x, field in zip(columns, kind, strict=True)], fields=list(kind)
    )
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), values)


def _entity(text: str, kind: str, start: int, end: int) -> int:
    """The same hash for all spellings of an entity."""
    name = text[start:end].lower() if kind == "email" else re.sub("[^0-9.]", "", text[start:end])
    return _hash(f"{kind} {name}")


_NEAR = pa.struct([("entity", pa.int64()), ("term", pa.int64()), ("gap", pa.int32())])


def _characters(words: Words) -> np.ndarray:
    """How many characters begin before each byte: bytes that continue one do not count."""
    return np.append(0, np.cumsum((words.data & 0xC0) != 0x80))


def _words_of(text: str, spans: list[tuple[str, int, int]]) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """Hashes of a text's distinct words, and for each entity the words that stand near it.

    These come with the number of words between both, the smallest if they meet more than once.
    """
    words = find_words(pa.array([text]), _LETTERS, lower=True)
    hashes, characters = words.hashes().view(np.int64), _characters(words)
    starts, ends = characters[words.starts], characters[words.ends]
    near: dict[tuple[int, int], int] = {}
    for kind, start, end in spans:
        entity = _entity(text, kind, start, end)
        before, after = int(np.searchsorted(ends, start, side="right")), int(np.searchsorted(starts, end))
        beside = [(before - 1 - gap, gap) for gap in range(min(2 * BESIDE, before))]
        beside += [(after + gap, gap) for gap in range(min(2 * BESIDE, len(hashes) - after))]
        for place, gap in beside:
            key = entity, int(hashes[place])
            near[key] = min(gap, near.get(key, gap))
    return np.unique(hashes), [(*key, gap) for key, gap in near.items()]


def _entities(text: Column) -> Column:
    """Each text's spans by pattern and, if there are any, its distinct entities and words, and
    which words stand near which entity."""

    @F.arrow_udf(
        f"spans {SPANS}, entities array<long>, terms array<long>, "
        "near array<struct<entity: long, term: long, gap: int>>"
    )
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            spans, entities, terms, near = [], [], [], []
            for text in texts:
                whole = text.as_py() or ""
                spans.append(own := pattern_spans(whole))
                entities.append(list({_entity(whole, *span) for span in own}))
                held, beside = _words_of(whole, own) if own else ([], [])
                terms.append(held)
                near.append(beside)
            longs = pa.list_(pa.int64())
            yield pa.StructArray.from_arrays(
                [_structs(spans, _SPAN), pa.array(entities, longs), pa.array(terms, longs), _structs(near, _NEAR)],
                ["spans", "entities", "terms", "near"],
            )

    return find(text)


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of a batch each word occurs, by the word's hash."""
    for batch in batches:
        texts, found = batch.column(0), []
        for a, b in slices(texts):
            words = find_words(texts[a:b], _LETTERS, lower=True)
            owner = np.repeat(np.arange(b - a, dtype=np.uint64), np.diff(words.bounds))
            hashes = words.hashes()
            order = np.lexsort((owner, hashes))
            hashes, owner = hashes[order], owner[order]
            fresh = np.ones(len(hashes), dtype=bool)
            fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
            found.append(hashes[fresh])
        hashes, counts = np.unique(np.concatenate(found or [[]]), return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes.astype(np.uint64).view(np.int64)), pa.array(counts)], ["term", "texts"]
        )


def _one_for_all(entities: DataFrame) -> DataFrame:
    """For each ``entity`` the one that stands for all in the same texts (``chosen``), with their number.

    What reveals one of them reveals the others. So a text that lists thousands of addresses does not
    pair each of them with each word.
    """
    number = [F.sum(F.xxhash64(F.lit(n), "row").cast("decimal(20,0)")).alias(f"texts_{n}") for n in (0, 1)]
    found = stored(entities.groupBy("entity").agg(F.count("*").alias("entity_texts"), *number), "entity-texts")
    same = ["entity_texts", "texts_0", "texts_1"]
    chosen = found.groupBy(*same).agg(F.min("entity").alias("chosen"))
    return found.join(chosen, same).select("entity", "chosen", "entity_texts")


def _revealing_terms(found: DataFrame, texts: DataFrame, disclosure: float) -> DataFrame:
    """The words that give some entity away, by hash."""
    total = max(texts.count(), 1)
    counts = texts.mapInArrow(_term_counts, "term long, texts long")
    counts = counts.groupBy("term").agg(F.sum("texts").alias("texts"))
    words = found.select("row", F.explode("terms").alias("term"))
    # A word reveals nothing if too few of its texts hold any entity at all.
    most = 1.001 * total ** (1 - disclosure)
    held = words.groupBy("term").agg(F.count("*").alias("held"))
    possible = held.join(counts, "term").where(F.col("texts") <= most * F.col("held"))
    possible = stored(possible.select("term", "texts"), "possible-terms")

    entities = found.select("row", F.explode("entities").alias("entity"))
    chosen = stored(_one_for_all(entities), "chosen-entities")
    # Far apart, only words and entities of several texts can say anything about each other.
    again = entities.join(chosen.where("entity_texts > 1"), "entity").select("row", "chosen", "entity_texts").distinct()
    far = words.join(possible.where("texts > 1"), "term").join(again, "row").groupBy("chosen", "term").agg(
        F.count("*").alias("both"), F.first("texts").alias("texts"), F.first("entity_texts").alias("entity_texts")
    )
    near = found.select("row", F.inline("near")).join(chosen, "entity").join(possible, "term")
    near = near.groupBy("chosen", "term").agg(
        F.count_distinct("row").alias("both"), F.first("texts").alias("texts"),
        F.first("entity_texts").alias("entity_texts"), F.min("gap").alias("gap"),
    )
    # Both count meetings, but only the far pairs count all of them.
    pairs = far.withColumn("gap", F.lit(2 * BESIDE)).unionByName(near).groupBy("chosen", "term").agg(
        *(F.max(name).alias(name) for name in ("both", "texts", "entity_texts")), F.min("gap").alias("gap")
    )
    # Information the term gives, log(P(entity | term) / P(entity)), over all that there is.
    doubt = F.greatest(F.col("gap") / BESIDE - 1, F.lit(0.0))
    share = F.col("entity_texts") / F.lit(float(total))
    given = (F.col("both") - doubt + PRIOR_TEXTS * share) / (F.col("texts") + PRIOR_TEXTS)
    whole = -F.log(share)
    return pairs.where((whole > 0) & (whole + F.log(given) >= disclosure * whole)).select("term").distinct()


def _filter_of(terms: DataFrame) -> np.ndarray:
    """A set bit for each term, at the place that its hash's last bits name.

    Tasks set the bits, slice by slice, so only whole slices of bytes reach the driver.
    """
    size = min(FILTER_BITS, max(1 << 10, 1 << (16 * terms.count()).bit_length()))
    width = min(size, 1 << _SLICE_BITS)

    def set_bits(places: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(width, dtype=np.uint8)
        bits[places["place"] % width] = 1
        packed = np.packbits(bits, bitorder="little").tobytes()
        return pd.DataFrame({"slice": [places["place"].iloc[0] // width], "bits": [packed]})

    place = F.col("term").bitwiseAND(F.lit(size - 1)).alias("place")
    slices_of = terms.select(place).distinct().groupBy(F.floor(F.col("place") / width))
    bits = np.zeros(size // 8, dtype=np.uint8)
    for row in slices_of.applyInPandas(set_bits, "slice long, bits binary").toLocalIterator():
        first = row["slice"] * width // 8
        bits[first : first + width // 8] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits


def _places(text: Column, terms: DataFrame) -> Column:
    """Where words stand that may be among the terms, but for those inside e-mail addresses."""
    shared = terms.sparkSession.sparkContext.broadcast(_filter_of(terms))

    def of_slice(texts: pa.Array, bits: np.ndarray) -> list[list[tuple]]:
        words = find_words(texts, _LETTERS, lower=True)
        hashes = words.hashes()
        place = hashes & np.uint64(8 * len(bits) - 1)
        hit = np.flatnonzero(bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1)
        characters = _characters(words)
        offsets = text_offsets(texts.fill_null(""))
        owner = np.searchsorted(words.bounds, hit, side="right") - 1
        begin = characters[(offsets - offsets[0])[owner]]
        starts, ends = characters[words.starts[hit]] - begin, characters[words.ends[hit]] - begin
        found: list[list[tuple]] = [[] for _ in range(len(texts))]
        rows = (owner, hashes[hit].view(np.int64), starts, ends)
        for n, *at in zip(*(column.tolist() for column in rows), strict=True):
            found[n].append(tuple(at))
        for n, own in enumerate(found):
            if own and "@" in (whole := texts[n].as_py()):
                emails = [m.span() for m in _EMAIL.finditer(whole) if m[1]]
                first = [start for start, _ in emails]
                last = [0, *(end for _, end in emails)]
                found[n] = [at for at in own if last[bisect_left(first, at[2])] <= at[1]]
        return found

    @F.arrow_udf("array<struct<term: long, start: int, end: int>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [own for a, b in slices(texts) for own in of_slice(texts[a:b], shared.value)]
            yield _structs(found, _PLACE)

    return find(text)


def private_spans(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    disclosure: float = DISCLOSURE,
) -> DataFrame:
    """Personal data in each whole text: the id, ``row`` (see :func:`row_key`) and ``spans``.

    ``spans`` holds entities found by pattern, then the ``term`` spans: words that
    reveal an entity, judged by how near both stand and how they are spread over all texts. They are marked in every
    text, with or without the entity. NULL and empty texts have no spans. Positions are code points, ends
    exclusive. There is one result row for each row of ``docs``.
    """
    key, text = row_key(id_col, text_col), F.col(text_col)
    found = docs.select(F.col(id_col), key.alias("row"), _entities(text).alias("found"))
    found = stored(found.select(id_col, "row", "found.*"), "entities")
    holding = found.where(F.size("spans") > 0)
    revealing = stored(_revealing_terms(holding, docs.select(text.alias("text")), disclosure), "terms")
    places = docs.select(key.alias("row"), _places(text, revealing).alias("places"))
    # For a plain inline, Spark adds a filter that searches every text once more, in a second Python worker.
    places = places.select("row", F.inline_outer("places")).join(revealing, "term")
    span = F.struct(F.lit("term").alias("kind"), "start", "end")
    terms = places.groupBy("row")
    terms = terms.agg(F.sort_array(F.collect_set(span)).alias("terms"))
    spans = F.when(F.col("terms").isNull(), F.col("spans")).otherwise(F.concat("spans", "terms"))
    found = found.drop("entities", "terms", "near").join(terms, "row", "left")
    return found.select(id_col, "row", spans.alias("spans"))


def without_spans(text: Column | str, spans: Column | str) -> Column:
    """The text with every span generalised to its kind, as in ``[email]``.

    Where spans overlap, the first one (the longest of those that begin together) stands for all.
    NULL stays NULL.
    """

    @F.arrow_udf("string")
    def replace(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, lists in batches:
            results = []
            for text, own in zip(texts, lists, strict=True):
                whole, parts, at = text.as_py(), [], 0
                for span in sorted(own.as_py() or [], key=lambda s: (s["start"], -s["end"])):
                    if span["start"] >= at:
                        parts += [whole[at : span["start"]], f"[{span['kind']}]"]
                    at = max(at, span["end"])
                results.append("".join(parts) + whole[at:] if parts else whole)
            yield pa.array(results, pa.string())

    return replace(text, spans)


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with personal data and revealing terms generalised; all columns stay."""
    spans = private_spans(docs, id_col, text_col).select("row", "spans").dropDuplicates(["row"])
    held = docs.select(F.struct("*").alias("doc"), row_key(id_col, text_col).alias("row"))
    clean = without_spans(F.col("doc")[text_col], F.col("spans")).alias(text_col)
    rest = [F.col("doc")[name].alias(name) if name != text_col else clean for name in docs.columns]
    return held.join(spans, "row", "left").select(*rest)
