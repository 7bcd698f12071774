"""Token ids in a fixed number of bits, written and read back as self-contained blocks.

A token file set is a folder of Parquet files. Each row is one block: whole documents in ascending
order of their id, with their id counts and all their token ids packed one after another, each in
as many bits as the vocabulary needs. ``first`` is the number of ids before the block in its
partition, and the folder ``partitions`` beside the blocks tells how many ids come before each
partition. So any block, and any id within it, can be unpacked without the ones before.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasonvar.llm.words import WORD_THEN_MARK, byte_classes, codes_by_word, find_words, slices

_LANES = 64
_SLICE_BYTES = 6 << 20
_BLOCK_NAMES = ["part", "block", "first", "bits", "doc_ids", "sizes", "data"]
_BLOCKS = (
    "part int, block int, first long, bits int, doc_ids array<long>, sizes array<long>, data binary"
)

_BETWEEN_BLANKS = byte_classes(b" \n")


def bits_for(vocabulary: int) -> int:
    """The fewest bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Store ids in ``bits`` bits each, lowest bit first. 64 ids fill exactly ``bits`` words."""
    groups = -(-len(ids) // _LANES)
    lanes = np.zeros(groups * _LANES, dtype=np.uint64)
    lanes[: len(ids)] = ids
    lanes = lanes.reshape(groups, _LANES).T.copy()
    words = np.zeros((bits, groups), dtype="<u8")
    for lane in range(_LANES):
        word, shift = divmod(lane * bits, 64)
        words[word] |= lanes[lane] << np.uint64(shift)
        if shift + bits > 64:
            words[word + 1] |= lanes[lane] >> np.uint64(64 - shift)
    return words.T.tobytes()


def unpack(data: bytes, bits: int, first: int, count: int) -> np.ndarray:
    """Ids ``first`` to ``first + count``, reading only the words that hold them."""
    start, end = first // _LANES, -(-(first + count) // _LANES)
    words = np.frombuffer(data, dtype="<u8", count=(end - start) * bits, offset=start * bits * 8)
    words = words.reshape(end - start, bits).T.copy()
    lanes = np.zeros((_LANES, end - start), dtype=np.uint64)
    for lane in range(_LANES):
        word, shift = divmod(lane * bits, 64)
        lanes[lane] = words[word] >> np.uint64(shift)
        if shift + bits > 64:
            lanes[lane] |= words[word + 1] << np.uint64(64 - shift)
    lanes &= np.uint64((1 << bits) - 1)
    skipped = first - start * _LANES
    return lanes.T.reshape(-1)[skipped : skipped + count].astype("<u4")


class WordEncoder:
    """Encodes texts word by word with the tokenizers library, each distinct word once."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task on each core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.kept: dict[int, bytes] = {}

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word. Plain ASCII words need lower case only before they are merged."""
        merge = self.tokenizer.model.tokenize
        plain = [word.isascii() and word.isalpha() for word in words]
        others = [word for word, is_plain in zip(words, plain, strict=True) if not is_plain]
        found = iter(self.tokenizer.encode_batch_fast(others, add_special_tokens=False))
        return [
            array("I", [t.id for t in merge(word.lower())] if is_plain else next(found).ids).tobytes()
            for word, is_plain in zip(words, plain, strict=True)
        ]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and where each text's begin (and the last one's end)."""
        words = find_words(texts, _BETWEEN_BLANKS, cut=WORD_THEN_MARK)
        return codes_by_word(words, self.encode_words, self.kept)


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of a tokenizer, with the words it knows, shared by the tasks of a worker."""
    return WordEncoder(tokenizer_json)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_json: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every whole text, append ``end_id`` and write the ids to a new folder ``path``.

    ``tokenizer_json`` is the content of a tokenizer file whose pre-tokenizer drops white space and
    parts letters from a full stop or comma, so that words can be encoded one by one, each distinct
    one once. NULL and empty texts have only the end id. Rows without a document id come first;
    rows that share one are ordered by text. Other columns are ignored.
    """
    from tokenizers import Tokenizer

    bits = bits_for(Tokenizer.from_str(tokenizer_json).get_vocab_size())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_json)
        part, block, first = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for a, b in slices(batch.column(1), _SLICE_BYTES):
                ids, bounds = encoder(batch.column(1)[a:b])
                ids = np.insert(ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part], pa.int32()),
                        pa.array([block], pa.int32()),
                        pa.array([first], pa.int64()),
                        pa.array([bits], pa.int32()),
                        pa.array([batch.column(0)[a:b].to_pylist()], pa.list_(pa.int64())),
                        pa.array([np.diff(bounds)], pa.list_(pa.int64())),
                        pa.array([pack(ids, bits)], pa.binary()),
                    ],
                    _BLOCK_NAMES,
                )
                block, first = block + 1, first + len(ids)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    rows.mapInArrow(encode, _BLOCKS).write.parquet(f"{path}/blocks")
    spark = docs.sparkSession
    own = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, size: total + size)
    counts = spark.read.parquet(f"{path}/blocks").groupBy("part").agg(F.sum(own).alias("ids"))
    # One row for each written partition, so one task can add them up.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before")).coalesce(
        1
    ).write.parquet(f"{path}/partitions")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file set, one row each.

    ``start`` is the number of ids of all documents before, ``n_tokens`` the number of the
    document's own, and ``id_bytes`` holds them as little-endian unsigned 32-bit integers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block = batch.slice(row, 1).to_pylist()[0]
                sizes = np.array(block["sizes"], dtype=np.int64)
                ends = np.cumsum(sizes)
                data = unpack(block["data"], block["bits"], 0, int(ends[-1])).tobytes()
                cuts = np.append(0, ends * 4).tolist()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(block["doc_ids"], pa.int64()),
                        pa.array(ends - sizes + block["first"] + block["before"]),
                        pa.array(sizes),
                        pa.array([data[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]),
                    ],
                    ["doc_id", "start", "n_tokens", "id_bytes"],
                )

    blocks = spark.read.parquet(f"{path}/blocks")
    # Holds one row for each written partition.
    partitions = F.broadcast(spark.read.parquet(f"{path}/partitions"))
    return blocks.join(partitions, "part").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, id_bytes binary"
    )
