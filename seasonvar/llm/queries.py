"""Ready-made corpus jobs over a data folder.

Each takes a session and a folder holding ``documents.parquet``, ``benchmark.parquet``,
``pages.parquet`` and ``embeddings.parquet``, works on the whole table and returns one row per input
row (top-k search: per query and rank), with results in full or as digests that are easy to compare.
Tokenizer files come from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonvar.llm.contamination import with_benchmark_hits
from seasonvar.llm.language import language_of, learn_languages
from seasonvar.llm.near import near_duplicates
from seasonvar.llm.notices import NAMES, license_notices
from seasonvar.llm.packed import read_token_files, write_token_files
from seasonvar.llm.passages import without_repeated_passages
from seasonvar.llm.pieces import pieces_and_text, read_model
from seasonvar.llm.private import KINDS, private_spans
from seasonvar.llm.urls import Rule, judge_url
from seasonvar.llm.vectors import top_products, whole_components
from seasonvar.llm.whitening import scaled_vector, whiten
from seasonvar.llm.work import work_path
from seasonvar.sources.tables import read_data_table

WORD_END_ID = 2
"""Id that ends each document in the token files."""

SITE_RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _hex(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, predicted from its text alone.

    A fifth of the documents, drawn by the checksum of their id, are held out: the models never
    see them, so comparing their ``lang_pred`` with their label measures accuracy.
    """
    docs = read_data_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = language_of("text", learn_languages(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.bits", "found.accepted"
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates; one document of each group is kept."""
    return near_duplicates(read_data_table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that stand elsewhere too, as a digest."""
    found = without_repeated_passages(read_data_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", _hex(F.col("kept")).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and of which items."""
    docs = read_data_table(spark, data_dir, "documents")
    found = with_benchmark_hits(docs.select("doc_id", "text"), read_data_table(spark, data_dir, "benchmark"))
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, hit: n + hit["end"] - hit["start"])
    return found.select("doc_id", "benchmark.*").select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        _hex(F.array_join("items", ",")).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    vectors = read_data_table(spark, data_dir, "embeddings")
    vectors = vectors.select("vec_id", whole_components("embedding").alias("v"))
    return top_products(vectors.where("vec_id % 100 = 0"), vectors)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address may be crawled, by site rules or else by its words."""
    pages = read_data_table(spark, data_dir, "pages")
    return pages.select("page_id", judge_url("url", SITE_RULES).alias("found")).select("page_id", "found.*")


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token ids and return what the files hold, with checksums."""
    with open(tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    path = work_path(spark, "token-files")
    write_token_files(read_data_table(spark, data_dir, "documents"), path, tokenizer, WORD_END_ID)
    found = read_token_files(spark, path)
    return found.select("doc_id", "start", "n_tokens", F.crc32("id_bytes").alias("ids_crc32"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where personal data, and terms that give it away, stand in each document."""
    found = private_spans(read_data_table(spark, data_dir, "documents"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_pattern = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select(
        "doc_id",
        *(of(kind) for kind in KINDS),
        _hex(written(by_pattern)).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of pieces, and digests of their ids and of the decoded text."""
    model = read_model(tokenizer_path("piece_bpe_32k.model"))
    docs = read_data_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", pieces_and_text("text", model).alias("found"))
    return docs.select("doc_id", "found.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        # The JSON text of a list of numbers is written without a string for each of them.
        _hex(F.btrim(F.to_json("ids"), F.lit("[]"))).alias("ids_sha256"),
        _hex(F.col("decoded")).alias("decoded_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licenses each document names or quotes.

    ``base_labels`` and the columns before it count names of licenses word by word; ``labels`` also has those whose
    notices stand there with a few edits.
    """
    found = license_notices("text").alias("found")
    docs = read_data_table(spark, data_dir, "documents").select("doc_id", found).select("doc_id", "found.*")
    names = F.filter("hits", lambda hit: hit["phrase"].isin([name.phrase for name in NAMES]))

    def labels(hits: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(hits["label"])), ",")

    return docs.withColumn("names", names).select(
        "doc_id",
        "n_words",
        F.size("names").cast("long").alias("n_base"),
        F.array_min(F.col("names.word")).alias("first_word"),
        F.array_max(F.col("names.word")).alias("last_word"),
        labels(F.col("names")).alias("base_labels"),
        labels(F.col("hits")).alias("labels"),
        "score",
    )


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding on the eight strongest decorrelated components, one row for each of them."""
    vectors = read_data_table(spark, data_dir, "embeddings")
    found = whiten(vectors, scaled_vector("embedding"))
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c")
    return found.select("vec_id", "n", "deviation", "identity_error", each).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        "deviation",
        "c.whitened",
        "c.explained",
        "identity_error",
    )
