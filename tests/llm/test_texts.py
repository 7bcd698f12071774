"""Operators that judge each text by itself, against plain statements of their rules."""

import random
import re
from os import environ
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from plan_text import plan_text
from pyspark.sql import functions as F

from seasonvar.llm import counts, packed, pieces, private, urls
from seasonvar.llm.contamination import benchmark_hits, with_benchmark_hits
from seasonvar.llm.language import UNKNOWN, language_of, learn_languages
from seasonvar.llm.words import slices

# Made-up texts with odd white space, case, scripts, marks and repeats.
ODD_TEXTS = [
    None, "", " ", "\n", "a", "  a  b\t\tc \r\n d", "▁ ▁x ▁▁", "aaaaaaaaaaaaa abababab", "É́é ﬁ Σς ΑΣ.",
    "it's. don't, <|endoftext|>. </s> x", "日本語 テスト🎉", "\x00\x1c\x85 \xa0z", "word " * 3000, "x" * 5000,
]
DOCS = "doc_id long, text string, ids string, found int, row string"


def _random_texts(seed, parts, count=300):
    draw = random.Random(seed)
    return ["".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(count)]


@pytest.fixture(scope="module")
def texts():
    return ODD_TEXTS + _random_texts(1, ["a", "The", "in", "er", " ", " ", "\n", "é", "▁", ".", ",", "12", "'s"])


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(n, text, "x", 1, "y") for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def _tokenizer(name):
    return Path(environ["TOKENIZER_DIR"], name)


def test_pieces_equal_the_library_and_decode_to_the_text(docs, texts):
    import sentencepiece

    model = pieces.read_model(str(_tokenizer("piece_bpe_32k.model")))
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = docs.withColumn("ids", pieces.piece_ids("text", model))
    found = found.withColumn("back", pieces.piece_text("ids", model))
    for row in found.withColumn("both", pieces.pieces_and_text("text", model)).collect():
        expected = library.encode(texts[row["doc_id"]] or "")
        assert row["ids"] == expected
        assert row["back"] == library.decode(expected)
        assert tuple(row["both"]) == (row["ids"], row["back"])


def test_token_files_hold_every_document_in_order(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer

    content = _tokenizer("word_bpe_49k.json").read_text(encoding="utf-8")
    packed.write_token_files(docs, str(tmp_path / "ids"), content, end_id=2)
    rows = sorted(packed.read_token_files(spark, str(tmp_path / "ids")).collect())
    library, start = Tokenizer.from_str(content), 0
    for row, text in zip(rows, texts, strict=True):
        expected = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row["start"], row["n_tokens"]) == (start, len(expected))
        assert memoryview(row["id_bytes"]).cast("I").tolist() == expected
        start += len(expected)


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_ids_can_be_read_from_any_position(bits):
    import numpy as np

    ids = np.random.default_rng(bits).integers(0, 1 << bits, 500)
    data = packed.pack(ids, bits)
    for first, count in ((0, 500), (63, 2), (64, 64), (499, 1), (130, 0)):
        assert packed.unpack(data, bits, first, count).tolist() == ids[first : first + count].tolist()


def test_token_counts_follow_edits(spark, texts):
    from tokenizers import Tokenizer

    content = _tokenizer("byte_bpe_50k.json").read_text(encoding="utf-8")
    library = Tokenizer.from_str(content)
    library.encode_special_tokens = True
    draw, rows = random.Random(2), []
    for text in texts:
        places = sorted(draw.sample(range(len(text or "") + 1), min(len(text or ""), 4) // 2 * 2))
        edits = [(a, b, draw.choice(["", " new", ".", None])) for a, b in zip(places[::2], places[1::2])]
        rows.append((text, edits or None))
    docs = spark.createDataFrame(rows, f"text string, edits {counts.EDITS}")
    docs = docs.withColumn("tree", counts.token_tree("text", content))
    docs = docs.withColumn("after", counts.edited_token_tree("text", "tree", "edits", content))
    for row in docs.collect():
        old, edits = row["text"] or "", [edit.asDict() for edit in row["edits"] or []]
        assert row["tree"]["sums"][1] == len(library.encode(old).ids)
        assert row["after"]["tree"]["sums"][1] == len(library.encode(counts.apply_edits(old, edits)).ids)


def test_leaves_stay_small_over_many_edits():
    content = _tokenizer("byte_bpe_50k.json").read_text(encoding="utf-8")
    counter, text, lengths, tree = counts.TokenCounter(content), "", [], [0]
    draw = random.Random(3)
    for number in range(400):
        # All at the end first, then anywhere.
        place = len(text) if number < 300 else draw.randrange(len(text))
        edit = {"start": place, "end": place, "replacement": f" some more words {number}."}
        encoded = counts._follow(counter, text, lengths, tree, [edit])
        text = counts.apply_edits(text, [edit])
        assert encoded < 800 and sum(lengths) == len(text)
    assert tree[1] == len(counter.tokenizer.encode(text).ids)


def test_personal_data_by_pattern():
    # Made-up addresses and numbers.
    parts = ["a", "@", ".", "c.d", "1", "22", "300", " ", "-", "+", "(", "x@y.z", "4111 1111 1111 1111", "10.0.0.1"]
    found = 0
    for text in _random_texts(3, parts, 5000):
        emails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        ips = [
            m.span()
            for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if all(int(part) <= 255 for part in m[0].split("."))
        ]
        spans = private.pattern_spans(text)
        assert [s[1:] for s in spans if s[0] == "email"] == emails
        assert [s[1:] for s in spans if s[0] == "ip"] == ips
        found += len(spans)
    assert found > 1000


def test_terms_that_give_an_entity_away_are_generalised(spark):
    # Made-up people: one rare surname always stands by one address.
    rows = [(n, f"Common words number {'abcdefgh'[n % 8]} are here today") for n in range(60)]
    rows += [(100, "Write to Zyxgard at zed@mail.example today"), (101, "Ask zed@mail.example or Zyxgard here")]
    rows += [(102, None), (103, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit(1))
    clean = {row["doc_id"]: row for row in private.sanitise(docs).collect()}
    assert clean[100]["text"] == "Write to [term] at [email] today"
    assert clean[101]["text"] == "Ask [email] or [term] here"
    assert clean[102]["text"] is None and clean[103]["text"] == "" and clean[0]["spans"] == 1
    assert all(clean[n]["text"] == text for n, text in rows[:60])


def test_terms_beside_an_entity_seen_once_are_generalised(spark):
    # Made-up people: a rare surname and an address that stand in one text only.
    rows = [(n, f"Common words number {'abcdefgh'[n % 8]} are here today") for n in range(60)]
    docs = spark.createDataFrame([*rows, (60, "Words here are Zyxgard zed@mail.example today")], "doc_id long, text string")
    clean = {row["doc_id"]: row["text"] for row in private.sanitise(docs).collect()}
    assert clean == dict(rows) | {60: "Words here are [term] [email] today"}


def test_revealing_terms_are_generalised_wherever_they_stand(spark):
    # Made-up people: a rare surname far from its address, and once more in a text without one.
    common = "común words are here today " * 8
    rows = [(n, common) for n in range(300)]
    rows += [(n, f"{common}Zyxgárd {common}zed@mail.example") for n in (300, 301)] + [(302, f"é zyxgárd, {common}")]
    rows += [(n, f"{common}Zyxgárd {common}ZED@mail.example") for n in range(303, 320)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    clean = {row["doc_id"]: row["text"] for row in private.sanitise(docs).collect()}
    assert clean[300] == clean[319] == f"{common}[term] {common}[email]"
    assert clean[302] == f"é [term], {common}"
    assert all(clean[n] == common for n in range(300))


def test_only_rare_words_beside_an_entity_are_generalised(spark):
    # Made-up people. One text holds an address and hundreds of words that stand nowhere else.
    common = "common words are here today " * 12
    rare = " ".join(f"rare{'abcdefghij'[n // 26 % 10]}{chr(97 + n % 26)}" for n in range(250))
    rows = [(n, common) for n in range(300)]
    rows += [(300, f"{rare} {common}Zyxgard zed@mail.example {common}{rare}"), (301, f"today Li li@mail.example {common}")]
    rows += [(302, f"{common}李伟 4111 1111 1111 1111 here today"), (303, f"words {rare[:6]}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    clean = {row["doc_id"]: row["text"] for row in private.sanitise(docs).collect()}
    assert clean[300] == f"{rare} {common}[term] [email] {common}{rare}"
    assert clean[301] == f"today [term] [email] {common}"
    assert clean[302] == f"{common}[term] [card] here today"
    assert all(clean[n] == common for n in range(300)) and clean[303] == rows[303][1]


def test_revealing_terms_are_searched_once(docs):
    spans = private.private_spans(docs)
    assert plan_text(spans, "simple").count("ArrowEvalPython") == 1


def test_workers_give_memory_back():
    status = Path("/proc/self/status")
    if not status.exists():
        pytest.skip("the system doesn't tell how much memory a process holds")

    def held():
        return int(re.search(r"RssAnon:\s+(\d+)", status.read_text())[1]) // 1024

    arrays = [np.ones(100_000, dtype=np.uint8) for _ in range(1_500)]
    last = np.ones(100_000, dtype=np.uint8)
    full = held()
    del arrays
    assert list(slices(pa.array(["a"]))) == [(0, 1)]
    assert held() < full - 100
    assert last.all()


def test_benchmark_words_equal_a_plain_search(spark):
    draw = random.Random(4)
    words = ["A", "b", "c,", "é"]
    items = [(n, " ".join(draw.choices(words, k=k))) for n, k in enumerate([0, 1, 3, 4, 7, 9, 9])]
    items = [(n, text if n != 1 else "zz") for n, text in items] + [(7, None), (None, "b b b b"), (3, "c c c c")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [None, "", "?!", "zz"] + [" ".join(draw.choices(words, k=draw.randint(1, 900))) for _ in range(30)]
    docs = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "doc_id long, text string")
    pattern = re.compile(r"[a-z0-9é]+")
    rows = docs.select("text", benchmark_hits("text", benchmark, window=4).alias("r")).collect()
    # The same in parts of a few bytes, also for repeated documents and with clashing names.
    clash = docs.union(docs).withColumns({"hits": F.lit(1), "k1": F.lit(2), "r": F.lit(3)})
    in_parts = with_benchmark_hits(clash, benchmark, into="r", window=4, part_bytes=30).select("text", "r").collect()
    assert sorted(in_parts, key=str) == sorted(rows * 2, key=str)
    assert with_benchmark_hits(docs, benchmark.limit(0)).where("size(benchmark.hits) > 0").isEmpty()
    assert with_benchmark_hits(docs.limit(0), benchmark, part_bytes=30).collect() == []
    for row in rows:
        own, hit, names = pattern.findall((row["text"] or "").lower()), set(), set()
        for item, text in items:
            passage = pattern.findall((text or "").lower())
            size = min(4, len(passage))
            windows = {tuple(passage[i : i + size]) for i in range(len(passage) - size + 1)} - {()}
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    names |= {str(item)} - {"None"}
        assert row["r"]["n_words"] == len(own)
        assert {w for s, e in row["r"]["hits"] for w in range(s, e)} == hit
        assert row["r"]["items"] == sorted(names)


def test_languages_of_held_out_texts(spark):
    draw = random.Random(5)
    syllables = {"xx": ["ba", "lo", "mi"], "yy": ["stre", "kt", "ung"]}

    def text(lang, size):
        return " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(size))

    known = [(n, text(lang, 40), lang) for n, lang in enumerate(["xx", "yy"] * 60)] + [(999, None, "xx"), (998, "q", None)]
    models = learn_languages(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    new = [(lang, text(lang, size), True) for lang in syllables for size in (3, 50, 4000)]
    new += [(UNKNOWN, None, False), (UNKNOWN, "", False), (UNKNOWN, "12 !? ’", False)]
    new += [("", "qwzxj " * 400, False)]
    docs = spark.createDataFrame(new, "lang string, text string, known boolean")
    for row in docs.withColumn("r", language_of("text", models)).collect():
        assert row["r"]["accepted"] == row["known"]
        assert 0 <= row["r"]["score"] <= 1
        assert not row["lang"] or row["r"]["lang"] == row["lang"]
    nothing = learn_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert docs.select(language_of("text", nothing)["lang"]).distinct().collect() == [(UNKNOWN,)]


def test_addresses(spark):
    rules = [urls.Rule("allow", "org"), urls.Rule("block", "a.org", "/x/")]
    cases = {
        None: ("", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "http://WWW.a.org/x/y?q#f": ("www.a.org", "/x/y", "a.org/x/", "block"),
        "http://a.org/X/": ("a.org", "/X/", "org/", "allow"),
        "http://a.org?x": ("a.org", "", None, "allow"),
        "http://b.com/porn": ("b.com", "/porn", None, "block"),
        "http://b.com/popcorn-pornic": ("b.com", "/popcorn-pornic", None, "allow"),
        "http://b.com/casino/casino": ("b.com", "/casino/casino", None, "allow"),
        "http://casino.com/poker": ("casino.com", "/poker", None, "block"),
    }
    docs = spark.createDataFrame([(url,) for url in cases], "url string")
    for row in docs.select("url", urls.judge_url("url", rules).alias("r")).collect():
        assert tuple(row["r"])[:4] == cases[row["url"]]


def test_general_vocabulary():
    # Made-up addresses.
    bad = [
        "http://casino-win.example/", "http://free-bets.example/a", "http://cheap-pills.example/", "http://spam-farm.example/",
        "http://a.example/online-pharmacy/discount-meds", "http://a.example/payday_loans", "http://a.example/nude-webcams",
        "http://a.example/pornstars", "http://a.example/Poker?bonus=1", "http://a.example/photoshop-crack-torrent",
    ]
    clean = [
        "http://news.example/2020/election-results", "http://a.example/adult-education", "http://a.example/free-software",
        "http://essex.example/history", "http://a.example/bet-betting-bets", "http://a.example/winter-freedom",
        "http://a.example/en/7944?page=2&ref=x", "http://a.example/pharmacy-school", "http://a.example/torrents-of-rain",
        "http://a.example/free-cash-flow", "http://a.example/money/student-loans",
        "http://a.example/anti-spam-policy", "http://a.example/tennis/singles-winners", "http://a.example/free-loan-calculator",
        "http://a.example/cheap-flights/discount", "http://a.example/steroid-free-inhalers", "http://a.example/free/pharmacy-course",
        "http://a.example/super-bowl-xxx",
    ]
    judge = urls._Judge((), urls.STRICT_TERMS, urls.SOFT_TERMS, urls.SOFT_TERMS_TO_BLOCK)
    assert [url for url in bad if judge(url)[3] != "block"] == []
    assert [url for url in clean if judge(url)[3] != "allow"] == []
    assert judge("http://a.example/bets-casinos")[5] == ["bet", "casino"]
