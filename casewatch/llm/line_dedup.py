"""Removes lines that many documents share, in a way that can be undone.

A :class:`LineIndex` keeps one exact reference per long line of each document,
a table of reference counts, and, per shard of the line keys, a cuckoo filter
of the keys with enough references to matter. Adding or deleting documents
changes counts; keys that cross the limit enter or leave their shard's filter.
Deduplication sends the references past the filters, which few unshared lines
pass, and settles those that do with exact counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.llm.storage import corpus_table, written

KEY = ["h1", "h2"]
REFERENCES = "h1 long, h2 long, doc long, copy long, line int"
COUNTS = "h1 long, h2 long, refs long"
FILTERS = "shard int, data binary"
#: Stands for a NULL doc_id, which so counts as one document before all others.
NO_ID = -(1 << 63)
_BLANK = b" \t\n\x0b\x0c\r"


class CuckooFilter:
    """A set of 64-bit keys held as 16-bit fingerprints, four to a bucket; keys can be deleted again.

    It never misses a key that it holds; it takes about one in 8,000 others for
    one of them. A full filter refuses keys; its owner then builds a larger one.
    """

    def __init__(self, capacity: int):
        self.table = np.zeros((1 << max(3, int(capacity / 3.2).bit_length()), 4), np.uint16)

    @classmethod
    def load(cls, data: bytes) -> CuckooFilter:
        own = cls(0)
        own.table = np.frombuffer(data, np.uint16).reshape(-1, 4).copy()
        return own

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = keys.astype(np.int64).view(np.uint64)
        print_ = ((keys >> np.uint64(48)).astype(np.uint16) | np.uint16(1)).astype(np.int64)
        first = (keys & np.uint64(len(self.table) - 1)).astype(np.int64)
        return print_, first, self._other(first, print_)

    def _other(self, bucket, print_):
        return bucket ^ (print_ * 0x5BD1E995 & (len(self.table) - 1))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        print_, a, b = self._places(keys)
        return ((self.table[a] == print_[:, None]) | (self.table[b] == print_[:, None])).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Adds the keys; False if the table has no room, which leaves it unusable."""
        table = self.table
        for turn, (p, a, b) in enumerate(zip(*(x.tolist() for x in self._places(keys)))):
            for bucket in (a, b):
                free = np.flatnonzero(table[bucket] == 0)
                if len(free):
                    table[bucket, free[0]] = p
                    break
            else:
                for kick in range(500):  # push fingerprints to their other buckets until one has room
                    slot = (turn + kick) % 4
                    p, table[b, slot] = int(table[b, slot]), p
                    b = self._other(b, p)
                    free = np.flatnonzero(table[b] == 0)
                    if len(free):
                        table[b, free[0]] = p
                        break
                else:
                    return False
        return True

    def delete(self, keys: np.ndarray) -> None:
        """Takes out keys that were inserted before."""
        for p, a, b in zip(*(x.tolist() for x in self._places(keys))):
            for bucket in (a, b):
                held = np.flatnonzero(self.table[bucket] == p)
                if len(held):
                    self.table[bucket, held[0]] = 0
                    break


def line_key(line: bytes) -> bytes:
    """A line without white space around it, its ASCII letters in lower case."""
    return line.strip(_BLANK).lower()


def line_references(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per line of ``docs`` (doc_id, text) whose key has ``min_chars`` code points or more.

    ``copy`` tells rows with the same doc_id but other texts apart; ``line`` is the line's number.
    """
    import xxhash

    def refer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, rows, lines = [], [], []
            for i, text in enumerate(batch.column("text")):
                for n, line in enumerate((text.as_py() or "").encode().split(b"\n")):
                    key = line_key(line)
                    if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars):
                        digests.append(xxhash.xxh3_128_digest(key))
                        rows.append(i)
                        lines.append(n)
            hashes = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
            at = pa.array(rows, pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(hashes[:, 0].copy()), pa.array(hashes[:, 1].copy()), batch.column("doc").take(at), batch.column("copy").take(at),
                                              pa.array(lines, pa.int32())], ["h1", "h2", "doc", "copy", "line"])

    return docs.select("text", *_identity()).mapInArrow(refer, REFERENCES)


def _identity() -> list:
    return [F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), F.xxhash64("doc_id", "text").alias("copy")]


@dataclass(frozen=True)
class LineIndex:
    """Lines of a set of documents. Each change returns a new index; the old one stays valid."""

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    min_docs: int = 5
    min_chars: int = 40
    shards: int = 64
    #: Frequent keys that a shard may hold on average; beyond that there are more shards.
    shard_keys: int = 1_000_000

    @classmethod
    def empty(cls, spark: SparkSession, **settings: int) -> LineIndex:
        return cls(*(spark.createDataFrame([], s) for s in (REFERENCES, COUNTS, FILTERS)), **settings)

    def insert(self, docs: DataFrame) -> LineIndex:
        """The index with the lines of ``docs`` added."""
        new = written(line_references(docs, self.min_chars), "line-references")
        return self._changed(self.references.unionByName(new), new, 1)

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """The index without the documents whose ``doc_id`` is listed."""
        gone = doc_ids.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc")).distinct()
        return self._changed(self.references.join(gone, "doc", "left_anti").select(*self.references.columns), self.references.join(gone, "doc", "left_semi"), -1)

    def _changed(self, references: DataFrame, moved: DataFrame, sign: int) -> LineIndex:
        change = moved.groupBy(KEY).agg((F.count("*") * sign).alias("change"))
        both = self.counts.withColumn("change", F.lit(0).cast("long")).unionByName(change.withColumn("refs", F.lit(0).cast("long")))
        totals = written(both.groupBy(KEY).agg(F.sum("refs").alias("before"), F.sum(F.col("refs") + F.col("change")).alias("refs"))
                         .where("before > 0 or refs > 0"), "line-counts")
        frequent = totals.where(F.col("refs") >= self.min_docs)
        crossed, grown, number = totals.where((F.col("before") >= self.min_docs) != (F.col("refs") >= self.min_docs)), self, frequent.count()
        if number > self.shards * self.shard_keys:  # all keys move to new shards
            crossed, grown = frequent, replace(self, filters=self.filters.limit(0), shards=2 * math.ceil(number / self.shard_keys))
        return replace(grown, references=references, counts=totals.where("refs > 0").select(*KEY, "refs"),
                       filters=written(grown._new_filters(crossed, totals), "line-filters"))

    def _shard(self):
        return F.pmod("h2", F.lit(self.shards)).cast("int").alias("shard")

    def _new_filters(self, crossed: DataFrame, totals: DataFrame) -> DataFrame:
        """Each shard's filter with the keys that crossed the limit inserted or deleted."""
        limit = self.min_docs

        def update(shard: tuple, old: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
            held, enter = keys[keys.before >= limit], keys[keys.refs >= limit]
            enter, leave = enter[enter.before < limit], held[held.refs < limit]
            room = len(old) and len(held) + len(enter) <= 3.4 * len(CuckooFilter.load(old.data.iloc[0]).table)
            if room:
                own = CuckooFilter.load(old.data.iloc[0])
                own.delete(leave.h1.to_numpy())
                if own.insert(enter.h1.to_numpy()):
                    return pd.DataFrame({"shard": [shard[0]], "data": [own.table.tobytes()]})
            every, size = keys[keys.refs >= limit].h1.to_numpy(), max(16, 2 * len(keys))
            while not (own := CuckooFilter(size)).insert(every):
                size *= 2
            return pd.DataFrame({"shard": [shard[0]], "data": [own.table.tobytes()]})

        # Shards without a crossing keep their filter; the others see all their frequent keys, should they have to grow.
        touched = crossed.select(self._shard()).distinct()
        frequent = totals.where((F.col("refs") >= self.min_docs) | (F.col("before") >= self.min_docs)).select(self._shard(), *KEY, "before", "refs")
        frequent = frequent.join(touched, "shard", "left_semi")
        changed = self.filters.join(touched, "shard", "left_semi").groupBy("shard").cogroup(frequent.groupBy("shard")).applyInPandas(update, FILTERS)
        return self.filters.join(touched, "shard", "left_anti").unionByName(changed)

    def _frequent_references(self, spread: int = 16) -> DataFrame:
        """References whose key some filter holds, with few others.

        Each shard's references are dealt to ``spread`` tasks, each of which
        reads the filter first and then streams the references past it.
        """
        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            now, own = None, None
            for batch in batches:
                shards = batch.column("shard").to_numpy()
                edges = np.flatnonzero(np.diff(shards)) + 1
                for a, b in zip([0, *edges], [*edges, len(shards)]):
                    part = batch.slice(a, b - a)
                    if shards[a] != now:
                        now, own = shards[a], None
                    if part.column("data")[0].is_valid:
                        own, part = CuckooFilter.load(part.column("data")[0].as_py()), part.slice(1)
                    if own is not None and part.num_rows:
                        hit = own.contains(part.column("h1").to_numpy())
                        yield pa.RecordBatch.from_arrays([part.column(c).filter(pa.array(hit)) for c in names], names)

        names = self.references.columns
        filters = self.filters.select("shard", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("deal"), "data")
        rows = self.references.select(self._shard(), F.pmod("copy", F.lit(spread)).cast("int").alias("deal"), F.lit(None).cast("binary").alias("data"), *names)
        # One number for both keys, so that a task holds whole (shard, deal) pairs, one after the other.
        both = (rows.unionByName(filters, allowMissingColumns=True).withColumn("shard", F.col("shard") * spread + F.col("deal")).drop("deal")
                .repartition("shard").sortWithinPartitions("shard", F.col("data").isNull()))
        return both.mapInArrow(look_up, REFERENCES)

    def dropped_lines(self) -> DataFrame:
        """(doc, copy, lines): the numbers of the lines that each document loses.

        A line found in ``min_docs`` documents stays only in the one with the largest id.
        """
        found = written(self._frequent_references(), "line-candidates")
        shared = found.groupBy(KEY).agg(F.count_distinct("doc").alias("docs"), F.max("doc").alias("last")).where(F.col("docs") >= self.min_docs)
        shared = written(shared, "shared-lines")  # a join of two stored tables can split the rows of a very common line
        return found.join(shared, KEY).where("doc < last").groupBy("doc", "copy").agg(F.collect_set("line").alias("lines"))

    def dedup(self, docs: DataFrame) -> DataFrame:
        """``docs`` of the index with shared lines taken out of ``text``, n_lines before that and n_dropped.

        NULL and empty texts have one empty line. Other columns stay; one named
        n_lines or n_dropped is replaced.
        """
        own = self.dropped_lines().select(F.col("doc").alias("__doc"), F.col("copy").alias("__copy"), F.col("lines").alias("__lines"))
        doc, copy = _identity()
        rows = docs.withColumns({"__doc": doc, "__copy": copy}).join(own, ["__doc", "__copy"], "left")
        lines = F.split("text", "\n", -1)
        keep = F.array_except(F.sequence(F.lit(0), F.size("__split") - 1), "__lines")
        return (rows.withColumn("__split", F.when(F.col("__lines").isNotNull(), lines))
                .withColumn("n_lines", (F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1).cast("long"))
                .withColumn("n_lines", F.coalesce("n_lines", F.lit(1)).cast("long"))
                .withColumn("n_dropped", F.coalesce(F.size("__lines"), F.lit(0)).cast("long"))
                .withColumn("text", F.when(F.col("__lines").isNull(), F.col("text")).otherwise(F.array_join(F.transform(keep, lambda i: F.get("__split", i)), "\n")))
                .drop("__doc", "__copy", "__lines", "__split"))


def document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line counts of every document and a digest of what stays of its text."""
    docs = corpus_table(spark, source_dir, "documents").select("doc_id", "text")
    rows = LineIndex.empty(spark).insert(docs).dedup(docs)
    return rows.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
