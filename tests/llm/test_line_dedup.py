"""Line dedup against a plain count, and deletions that undo insertions."""

import random
from collections import defaultdict

import numpy as np

from casewatch.llm.line_dedup import CuckooFilter, LineIndex


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))


def plain(docs, min_docs=5, min_chars=40):
    held = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            held[key(line)].add(-1 if doc_id is None else doc_id)
    out = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        own = -1 if doc_id is None else doc_id
        kept = [x for x in lines if len(key(x)) < min_chars or len(held[key(x)]) < min_docs or max(held[key(x)]) == own]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def corpus():
    rng = random.Random(1)
    shared = [f"This line number {i} is shared by many documents é" for i in range(12)] + ["é" * 39, "é" * 40, ""]
    docs = []
    for i in range(80):
        lines = [rng.choice(["", "  ", "\t"]) + rng.choice(shared).swapcase() if rng.random() < .3 else rng.choice(shared) for _ in range(rng.randint(1, 6))]
        docs.append((i, "\n".join(lines + [f"only here {i} " * 5])))
    return docs + [(None, shared[0]), (None, None), (3, docs[3][1]), (4, shared[1]), (200, None), (201, ""), (202, "\n")]


def result(index, docs):
    return sorted([(r.doc_id, r.n_lines, r.n_dropped, r.text or "") for r in index.dedup(docs).collect()], key=str)


def test_cuckoo_filter_holds_and_forgets():
    keys = np.random.default_rng(0).integers(-2**63, 2**63 - 1, 20_000)
    own = CuckooFilter(10_000)
    assert own.insert(keys[:10_000]) and own.contains(keys[:10_000]).all()
    assert own.contains(keys[10_000:]).mean() < 0.002
    own.delete(keys[:5_000])
    assert own.contains(keys[5_000:10_000]).all() and own.contains(keys[:5_000]).mean() < 0.002
    assert CuckooFilter.load(own.table.tobytes()).contains(keys[5_000:10_000]).all()


def test_dedup_equals_a_plain_count_and_can_be_undone(spark):
    rows = corpus()
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n_lines int")
    index = LineIndex.empty(spark, shards=4).insert(docs)
    assert result(index, docs) == plain(rows)
    first = [r for r in rows if r[0] is not None and r[0] < 12]
    some = docs.where("doc_id < 12")
    rest = index.delete(docs.where("doc_id >= 12 or doc_id is null"))
    assert result(rest, some) == plain(first)
    assert result(rest.insert(docs.where("doc_id >= 12 or doc_id is null")), docs) == plain(rows)


def test_more_frequent_lines_take_more_shards(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    index = LineIndex.empty(spark, shards=1, shard_keys=3).insert(docs.where("doc_id < 12"))
    assert index.shards == 1
    index = index.insert(docs.where("doc_id >= 12 or doc_id is null"))
    assert index.shards > 4 and index.filters.count() > 1
    assert result(index, docs) == plain(rows)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert LineIndex.empty(spark).insert(docs).dedup(docs).collect() == []
