"""Best-fit packing of documents into fixed-length training sequences.

Which lengths share a sequence is decided on the histogram of piece lengths,
whose size the sequence length bounds: minimum bin slack looks for the fullest
feasible combination of the lengths that are left, then takes as many sequences
of that combination as the counts allow. The pieces themselves are then dealt
to the places of their length by a distributed numbering.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewatch.llm.storage import corpus_table, written
from casewatch.llm.tokenizing import byte_encoder, tokenizer_file

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, deal long"
#: Pieces of one length that are numbered together in one sort.
DEALT_TOGETHER = 200_000


def fullest_combination(counts: dict[int, int], capacity: int) -> Counter:
    """The available lengths with the largest sum up to ``capacity``, holding the longest length.

    Subset sums are bits of one integer; the sets after each step are kept to
    trace the best sum back to its lengths.
    """
    lengths = sorted((n for n, c in counts.items() if c), reverse=True)
    first, mask = lengths[0], (1 << (capacity - lengths[0] + 1)) - 1
    steps, sums = [], 1
    for n in lengths:
        left, take = min(counts[n] - (n == first), (capacity - first) // n), 1
        while left > 0:  # multiples in powers of two cover every count up to ``left``
            take = min(take, left)
            steps.append((n, take, sums))
            sums |= (sums << (n * take)) & mask
            left, take = left - take, take * 2
        if sums >> (capacity - first):
            break
    best, chosen = sums.bit_length() - 1, Counter({first: 1})
    for n, take, before in reversed(steps):
        if not before >> best & 1:
            chosen[n] += take
            best -= n * take
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, Counter]]:
    """(number of sequences, lengths in each) until every length is used up.

    Each entry uses up at least one length or leaves too few for another, so the list
    stays in proportion to the distinct lengths, not to the number of pieces.
    """
    left, plan = dict(counts), []
    while any(left.values()):
        chosen = fullest_combination(left, capacity)
        times = min(left[n] // k for n, k in chosen.items())
        plan.append((times, chosen))
        for n, k in chosen.items():
            left[n] -= times * k
    return plan


def place_table(plan: list[tuple[int, Counter]]) -> list[tuple[int, int, int, int, int, int]]:
    """Rows (length, first number, end number, pieces a sequence, first sequence, first offset) of the plan."""
    given, rows, sequence = Counter(), [], 0
    for times, chosen in plan:
        offset = 0
        for n, k in chosen.items():
            rows.append((n, given[n], given[n] + times * k, k, sequence, offset))
            given[n] += times * k
            offset += n * k
        sequence += times
    return rows


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces of at most ``capacity`` ids of each encoded text; only longer documents are cut, and their first piece is the short one."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(tokenizer)
        for batch in batches:
            out = []
            for doc_id, text, deal in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "deal"))):
                ids = np.append(encoder.encode(text or ""), np.uint32(end_id)).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                out += [(doc_id, i, a, b - a, zlib.crc32(ids[a:b].tobytes()), deal + i) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            if out:
                types = (pa.int64(), pa.int32(), *[pa.int64()] * 4)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], [c.split()[0] for c in PIECES.split(", ")])

    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("deal")).mapInArrow(cut, PIECES)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (with length and an even hash ``deal``) with their sequence_id and offset.

    The pieces must be stored, as they are read more than once. Pieces of one
    length are split by ``deal`` into groups of about DEALT_TOGETHER, so
    thousands of copies are never numbered in one task.
    """
    spark = pieces.sparkSession
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    groups = 1 + max(counts.values(), default=0) // DEALT_TOGETHER
    dealt = pieces.withColumn("dealt", F.pmod("deal", F.lit(groups)).cast("int"))
    earlier = Window.partitionBy("length").orderBy("dealt").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy("length", "dealt").count().select("length", "dealt", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    order = Window.partitionBy("length", "dealt").orderBy("deal", "doc_id", "piece")
    numbered = dealt.withColumn("number", F.row_number().over(order) - 1).join(before, ["length", "dealt"]).withColumn("number", F.col("number") + F.col("before"))
    places = spark.createDataFrame(place_table(plan_sequences(counts, capacity)),
                                   "length long, first long, end long, each long, first_sequence long, first_offset long")
    # A length's places are an array on one row, so the join has one match per piece.
    places = places.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("first", "end", "each", "first_sequence", "first_offset"))).alias("places"))
    place = F.filter("places", lambda p: (p["first"] <= F.col("number")) & (F.col("number") < p["end"]))[0]
    at = F.col("number") - F.col("place.first")
    return numbered.join(F.broadcast(places), "length").withColumn("place", place).select(
        *[c for c in pieces.columns if c != "deal"],
        (F.col("place.first_sequence") + F.floor(at / F.col("place.each"))).alias("sequence_id"),
        (F.col("place.first_offset") + at % F.col("place.each") * F.col("length")).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Every document of ``docs`` (doc_id, text), encoded, ended by ``end_id`` and packed.

    NULL texts count as empty and take one token. Rows that repeat are packed
    as often as they occur. An empty table gives an empty result.
    """
    return pack(written(token_pieces(docs, tokenizer, capacity, end_id), "token-pieces"), capacity)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Packs the documents into as few sequences of 2048 tokens as the lengths allow."""
    return pack_documents(corpus_table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
