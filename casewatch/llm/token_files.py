"""Token ids in binary blocks: one zstandard frame per document, one dictionary for all.

A block holds a header, an offset index and the frames of consecutive
documents. Frames share a dictionary trained on serialized id arrays, so short
documents compress well and still open alone; the header names the dictionary
by its hash. Blocks are rows of a Parquet table, which any store Spark reaches
can hold, and ascend by doc_id within and across partitions.

Block layout, little-endian: magic ``TOKB``, id width in bytes (uint8), count
(uint32), dictionary hash (32 bytes), count x (offset uint64, tokens uint32),
frames. Offsets count from the first frame; an entry's frame ends where the
next begins.
"""

from __future__ import annotations

import hashlib
import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewatch.llm.storage import corpus_table, written
from casewatch.llm.tokenizing import tokenizer_file, word_encoder

MAGIC = b"TOKB"
_HEAD = struct.Struct("<4sBI32s")
_ENTRY = np.dtype([("offset", "<u8"), ("tokens", "<u4")])

BLOCKS = "part int, block int, tokens_before long, n_tokens long, doc_ids array<long>, data binary"
TOKENS = "part int, doc_id long, start long, n_tokens long, ids_crc32 long"


def train_dictionary(samples: Iterable[bytes], size: int = 65536) -> bytes:
    """A shared dictionary for serialized id arrays; empty if there is too little to learn from."""
    samples = [s for s in samples if len(s) >= 8]
    try:
        return zstandard.train_dictionary(min(size, sum(map(len, samples)) // 8), samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def pack_block(arrays: list[np.ndarray], dictionary: bytes, width: int) -> bytes:
    """One block of id arrays, each its own frame."""
    frames = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
    packed = [frames.compress(a.astype(f"<u{width}").tobytes()) for a in arrays]
    index = np.zeros(len(arrays), _ENTRY)
    index["offset"] = np.cumsum([0, *map(len, packed)])[:-1]
    index["tokens"] = [len(a) for a in arrays]
    return _HEAD.pack(MAGIC, width, len(arrays), hashlib.sha256(dictionary).digest()) + index.tobytes() + b"".join(packed)


def open_block(block: bytes, dictionary: bytes, wanted: Iterable[int] | None = None) -> Iterator[np.ndarray]:
    """The id arrays of a block, or only those at the positions ``wanted``."""
    magic, width, count, digest = _HEAD.unpack_from(block)
    if magic != MAGIC or digest != hashlib.sha256(dictionary).digest():
        raise ValueError("not a token block of this dictionary")
    index = np.frombuffer(block, _ENTRY, count, _HEAD.size)
    first = _HEAD.size + index.nbytes
    ends = [*index["offset"][1:].tolist(), len(block) - first]
    frames = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    view = memoryview(block)
    for i in range(count) if wanted is None else wanted:
        size = int(index["tokens"][i]) * width
        raw = frames.decompress(view[first + int(index["offset"][i]):first + ends[i]], max_output_size=size)
        yield np.frombuffer(raw, f"<u{width}").astype("<u4")


def encode_blocks(docs: DataFrame, tokenizer: str, dictionary: bytes, end_id: int, width: int = 2,
                  block_tokens: int = 1_000_000) -> DataFrame:
    """Blocks of the encoded texts of ``docs`` (doc_id, text) in ascending doc_id order.

    NULL texts count as empty; rows with equal ids follow each other by text,
    NULL ids come first. ``width`` must hold every id of the tokenizer.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, before = TaskContext.get().partitionId(), 0, 0
        ids, arrays, held = [], [], 0

        def full() -> pa.RecordBatch:
            row = {"part": [part], "block": [block], "tokens_before": [before], "n_tokens": [held],
                   "doc_ids": [ids], "data": [pack_block(arrays, dictionary, width)]}
            return pa.RecordBatch.from_pydict(row, pa.schema([("part", pa.int32()), ("block", pa.int32()), ("tokens_before", pa.int64()),
                                                              ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("data", pa.binary())]))

        end = np.array([end_id], "<u4")
        for batch in batches:
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), word_encoder(tokenizer).encode(batch.column("text"))):
                ids.append(doc_id)
                arrays.append(np.concatenate([found, end]))
                held += len(arrays[-1])
                if held >= block_tokens:
                    yield full()
                    block, before, ids, arrays, held = block + 1, before + held, [], [], 0
        if ids:
            yield full()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(encode, BLOCKS)


def read_tokens(blocks: DataFrame, dictionary: bytes) -> DataFrame:
    """One row per document of the blocks: its place in the whole id sequence, length and checksum."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                out, start = [], row["tokens_before"]
                for doc_id, ids in zip(row["doc_ids"], open_block(row["data"], dictionary)):
                    out.append((row["part"], doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
                    start += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), *[pa.int64()] * 4))],
                                                 ["part", "doc_id", "start", "n_tokens", "ids_crc32"])

    sizes = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row per written partition
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))
    return (blocks.mapInArrow(decode, TOKENS).join(offsets, "part")
            .select("doc_id", (F.col("start") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32"))


def sample_dictionary(docs: DataFrame, tokenizer: str, sample_docs: int = 1000, sample_chars: int = 20_000) -> bytes:
    """A dictionary trained on the openings of up to ``sample_docs`` encoded documents; only compression depends on it."""
    texts = docs.where("length(text) > 0").select(F.substring("text", 1, sample_chars).alias("text")).limit(sample_docs).toArrow().column("text").combine_chunks()
    return train_dictionary(ids.astype("<u2").tobytes() for ids in word_encoder(tokenizer).encode(texts))


def document_token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes every document's token ids as blocks, reads them back and returns each document's place and checksum."""
    docs, tokenizer = corpus_table(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json")
    dictionary = sample_dictionary(docs, tokenizer)
    return read_tokens(written(encode_blocks(docs, tokenizer, dictionary, end_id=2), "token-blocks"), dictionary)
