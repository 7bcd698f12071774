"""License notices against a plain search and a plain edit distance."""

import random
import re

from seasonvar.llm.notices import NAMES, SENTENCES, Notice, NoticeFinder, license_notices, parts


def words_of(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def fewest_edits(phrase, text):
    """Fewest single-character edits that turn a piece of the text into the phrase."""
    row = [0] * (len(text) + 1)
    for n, a in enumerate(phrase, 1):
        last, row = row, [n]
        for m, b in enumerate(text, 1):
            row.append(min(last[m] + 1, row[-1] + 1, last[m - 1] + (a != b)))
    return min(row)


def test_exact_names_equal_a_plain_search(spark):
    draw = random.Random(4)
    pieces = ["MIT", "License", "license", "apache", "General", "public", "é", "Ünder", "x1", ".", " ", "-", "\n", "_"]
    texts = ["".join(draw.choices(pieces, k=40)) for _ in range(300)]
    texts += [None, "", " .", "MIT-License", "MIT LICENSEmit license", "mit license mit license", "w " * 50_000 + "mit license"]
    rows = [(n, text, "x", 1) for n, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hits string, score int")
    found = docs.select("doc_id", license_notices("text", NAMES).alias("found")).collect()
    assert len(found) == len(texts)
    for row in found:
        text, got = texts[row["doc_id"]], row["found"]
        words = words_of(text)
        want = sorted(
            (n, notice.phrase)
            for notice in NAMES
            for n in range(len(words))
            if words[n : n + notice.phrase.count(" ") + 1] == notice.phrase.split()
        )
        assert [(hit["word"], hit["phrase"]) for hit in got["hits"]] == want
        assert got["n_words"] == len(words) and got["score"] == (1.0 if want else 0.0)
        for hit in got["hits"]:
            assert words_of(text[hit["start"] : hit["end"]]) == hit["phrase"].split()
    assert docs.limit(0).select(license_notices("text")).collect() == []


def test_edited_notices_equal_an_edit_distance():
    draw = random.Random(5)
    for notice in (SENTENCES[0], SENTENCES[4], SENTENCES[9]):
        finder = NoticeFinder([notice])
        for edits in range(notice.edits + 4):
            for _ in range(12):
                letters = list(notice.phrase)
                for place in draw.sample(range(len(letters)), edits):
                    letters[place] = draw.choice(["", "q", letters[place] + "z"])
                text = f"some words {''.join(letters)} and more"
                plain = f" {' '.join(text.split())} "
                fewest = fewest_edits(notice.sought, plain)
                _, hits = finder.find(text)
                assert [hit[2] for hit in hits] == ([fewest] if fewest <= notice.edits else [])


def test_a_phrase_is_cut_into_one_part_more_than_its_edits():
    for notice in NAMES + SENTENCES:
        found = parts(notice)
        assert len(found) == notice.edits + 1 and "".join(part for _, part in found) == notice.sought
        # Shorter parts would stand in most texts.
        assert min(len(part) for _, part in found) >= 8


def test_ordinary_text_has_no_notice():
    finder = NoticeFinder(NAMES + SENTENCES)
    text = "The driver must hold a license. The public library is free of charge to any person; copy the general rules."
    assert finder.find(text)[1] == []
    # Close places of one notice: the better one counts.
    assert [hit[2] for hit in NoticeFinder([Notice("a", "one two three", 2)]).find("one two three one twx three")[1]] == [0, 1]
