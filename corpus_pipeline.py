"""Prepare a corpus of documents for training, stage by stage.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, data_dir)`` and returns the
documents it keeps, with all their columns; the last one returns their token ids. ``run`` writes
what each stage returns to shared storage and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonvar.llm import near
from seasonvar.llm.contamination import with_benchmark_hits
from seasonvar.llm.language import language_of, learn_languages
from seasonvar.llm.pieces import pieces_and_text, read_model
from seasonvar.llm.private import sanitise
from seasonvar.llm.queries import tokenizer_path
from seasonvar.llm.work import stored
from seasonvar.sources.tables import read_data_table


SIMILARITY = 80
"""Percent of shared shingles from which two documents count as near duplicates."""


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those that read like none of the labelled languages."""
    return docs.where(language_of("text", learn_languages(docs))["accepted"])


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near.one_of_each_group(docs, similarity=SIMILARITY)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    benchmark = read_data_table(spark, data_dir, "benchmark")
    found = with_benchmark_hits(docs, benchmark, into="benchmark_hits")
    return found.where(F.size("benchmark_hits.hits") == 0).drop("benchmark_hits")


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Generalise personal data, and terms that give it away, to their kind."""
    return sanitise(docs)


def as_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with whether they decode to exactly its text."""
    model = read_model(tokenizer_path("piece_bpe_32k.model"))
    docs = docs.select("doc_id", "text", pieces_and_text("text", model).alias("found"))
    same = F.col("found.decoded") == F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", "found.ids", F.size("found.ids").alias("n_tokens"), same.alias("decodes")
    )


STAGES = [
    ("language", known_languages),
    ("near-duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("personal-data", without_personal_data),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_data_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
