"""Joins documents whose sets of word n-grams are similar.

Texts with the same set form one node, so copies are never compared. MinHash
bands tie nodes together that may be similar; the ties give groups, and all
pairs within a group are judged where they lie: MinHash values are compared a
few at a time, and a pair is dropped as soon as the posterior probability that
its similarity reaches the threshold falls below a tolerance. Pairs that remain
are verified on their full sets. Only counts and one tie per node leave a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.llm.components import components
from casewatch.llm.storage import corpus_table, written

WORDS = 5
#: MinHash values of a set: BANDS times ROWS. A pair at similarity 0.8 shares no band once in 300,000 times.
BANDS, ROWS = 32, 5
#: MinHash values compared before a pair is judged again.
STEP = 32
#: A pair is dropped when it reaches the threshold with less than this probability.
TOLERANCE = 1e-6
#: Texts that one task compares with each other.
BLOCK = 1500
#: What str.split() takes for white space.
WHITE_SPACE = r"(?U)[\s\x1c-\x1f]+"

_FACTORS = np.random.default_rng(5).integers(1, 2**63, (BANDS * ROWS + WORDS, 1), dtype=np.uint64) | np.uint64(1)
_KNOWN: dict[str, int] = {}


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of each run of WORDS words; a shorter text is one run, an empty one none."""
    if len(_KNOWN) > 1_000_000:
        _KNOWN.clear()
    ws = (text or "").split()
    for w in set(ws).difference(_KNOWN):
        _KNOWN[w] = xxhash.xxh3_64_intdigest(w)
    hashes = np.array([_KNOWN[w] for w in ws], np.uint64)
    n = min(WORDS, len(ws))
    if not n:
        return hashes
    total = np.zeros(len(ws) - n + 1, np.uint64)
    for i in range(n):
        total = (total ^ (total >> np.uint64(31))) * _FACTORS[-1 - i] + hashes[i:len(ws) - n + 1 + i]
    return np.unique(total ^ (total >> np.uint64(29)))


def minhashes(values: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each of BANDS * ROWS hash functions."""
    out = np.empty(BANDS * ROWS, np.uint32)
    for i in range(0, len(out), 16):
        out[i:i + 16] = ((values * _FACTORS[i:i + 16]) >> np.uint64(32)).min(axis=1)
    return out


def fewest_matches(threshold: float, tolerance: float) -> list[tuple[int, int]]:
    """(values compared, matches needed to go on) after each step.

    With an even prior, a similarity of ``threshold`` or more after m matches
    in n values has the probability that n + 1 draws at ``threshold`` succeed m times at most.
    """
    out = []
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        total = 0.0
        for m in range(n + 1):
            total += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
            if total >= tolerance:
                out.append((n, m))
                break
    return out


def similar_pairs(sets: list[np.ndarray], own: np.ndarray, across: bool, threshold: float) -> Iterator[tuple[int, int]]:
    """Positions of the similar pairs among ``sets``; with ``across`` only those between different blocks ``own``."""
    values, limits = np.array([minhashes(s) for s in sets]), fewest_matches(threshold, TOLERANCE)
    whole = [None] * len(sets)
    for i in range(len(sets) - 1):
        rest = np.arange(i + 1, len(sets))
        if across:
            rest = rest[own[rest] != own[i]]
        matches, done = np.zeros(len(rest), int), 0
        for n, needed in limits:
            matches += (values[rest, done:n] == values[i, done:n]).sum(axis=1)
            stay = matches >= needed
            rest, matches, done = rest[stay], matches[stay], n
        for j in rest.tolist():
            for k in (i, j):
                if whole[k] is None:
                    whole[k] = frozenset(sets[k].tolist())
            common = len(whole[i] & whole[j])
            if common >= threshold * (len(sets[i]) + len(sets[j]) - common) - 1e-9:
                yield i, j


def signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, copy, node, bands) of ``docs`` (doc_id, text); the node is a 64-bit hash of the text's set, NULL without words."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, bands = [], []
            for text in batch.column("text"):
                values = shingles(text.as_py())
                nodes.append(xxhash.xxh3_64_intdigest(values.tobytes()) - 2**63 if len(values) else None)
                rows = minhashes(values).reshape(BANDS, ROWS) if len(values) else []
                bands.append([xxhash.xxh3_64_intdigest(row.tobytes(), i) - 2**63 for i, row in enumerate(rows)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("copy"), pa.array(nodes, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                                             ["doc_id", "copy", "node", "bands"])

    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("copy")).mapInArrow(sign, "doc_id long, copy long, node long, bands array<long>")


def join_similar(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) with its class and its number of links.

    A link is another row with a similarity of ``threshold`` or more; linked
    rows share a class. Returns doc_id, copy (a hash of the row), class (a
    hash that names the class), class_id (its smallest doc_id) and n_links.
    Texts without words have no links and a class of their own, named by
    their doc_id.
    """
    signed = written(signatures(docs), "signatures")
    nodes = signed.where("node is not null").groupBy("node").agg(F.count("*").alias("docs"), F.min(F.struct("doc_id", "copy", "bands")).alias("one"))
    nodes = written(nodes.select("node", "docs", "one.*"), "distinct-sets")
    bands = nodes.select("node", F.explode("bands").alias("band"))
    shared = written(bands.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1").select("band", "hub"), "shared-bands")
    groups = written(components(bands.join(shared, "band").select(F.col("node").alias("a"), F.col("hub").alias("b"))), "candidate-groups")

    # Large groups are cut into blocks, and each pair of blocks is one task.
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = groups.join(blocks, "component").join(nodes.drop("bands"), "node").withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    texts = docs.select(F.col("doc_id"), F.xxhash64("doc_id", "text").alias("copy"), "text")
    members = members.join(texts, (members.copy == texts.copy) & members.doc_id.eqNullSafe(texts.doc_id)).select("node", "component", "docs", "blocks", "own", "text")
    dealt = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("node", "component", "docs", "blocks", "own", "text", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def judge(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node").reset_index(drop=True)
        across = rows.low.iloc[0] != rows.high.iloc[0]
        names, counts, root = rows.node.tolist(), rows.docs.tolist(), list(range(len(rows)))
        links = [0] * len(rows)

        def top(i: int) -> int:
            while root[i] != i:
                root[i] = i = root[root[i]]
            return i

        for i, j in similar_pairs([shingles(t) for t in rows.text], rows.own.to_numpy(), across, threshold):
            links[i] += counts[j]
            links[j] += counts[i]
            root[top(i)] = top(j)
        return pd.DataFrame({"node": names, "tie": [names[top(i)] for i in range(len(names))], "links": links, "blocks": rows.blocks})

    judged = written(dealt.groupBy("component", "low", "high").applyInPandas(judge, "node long, tie long, links long, blocks int"), "links")
    # Ties of a group that one task saw whole are its classes; those of other groups are joined across their blocks.
    across = components(judged.where("blocks > 1").select(F.col("node").alias("a"), F.col("tie").alias("b")))
    classes = judged.where("blocks = 1").select("node", F.col("tie").alias("class")).union(across)
    links = judged.groupBy("node").agg(F.sum("links").alias("links"))
    found = nodes.select("node", "docs", "doc_id").join(links, "node", "left").join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
    found = written(found, "classes")
    first = found.groupBy("class").agg(F.min("doc_id").alias("class_id"))
    found = found.join(first, "class").select("node", "class", "class_id", (F.coalesce("links", F.lit(0)) + F.col("docs") - 1).alias("n_links"))
    alone = signed.where("node is null").select("doc_id", "copy", F.lit(None).cast("long").alias("class"), F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return signed.where("node is not null").join(found, "node").select(*alone.columns).union(alone)


def one_of_each(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs`` without those that repeat a similar text; the smallest doc_id of each class stays.

    Texts without words all stay.
    """
    found = written(join_similar(docs.select("doc_id", "text"), threshold), "similar")
    first = found.where("class is not null").groupBy("class").agg(F.min(F.struct("doc_id", "copy")).alias("one")).select("one.*")
    first = first.select(F.col("doc_id").alias("__id"), F.col("copy").alias("__copy"))
    rows = docs.withColumn("__own", F.xxhash64("doc_id", "text"))
    with_words = F.length(F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, "")) > 0
    kept = rows.where(with_words).join(first, (F.col("__own") == F.col("__copy")) & F.col("doc_id").eqNullSafe(F.col("__id")))
    return kept.dropDuplicates(["__own", "doc_id"]).select(docs.columns).union(docs.where(~with_words))


def document_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class of similar texts and number of links of every document."""
    return join_similar(corpus_table(spark, source_dir, "documents").select("doc_id", "text")).select("doc_id", "class_id", "n_links")
