"""Exact copies against a plain dictionary of texts."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from casewatch.llm.content_sort import document_copies, same_texts


def plain(rows, best):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    out, seen = [], set()
    for doc_id, text in rows:
        text = text or ""
        ids = [i for i in groups[text] if i is not None]
        keep = best(ids) if ids else None
        kept = doc_id == keep and (text, doc_id) not in seen
        seen.add((text, doc_id))
        out.append((doc_id, keep, len(groups[text]), kept, hashlib.sha256(text.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("keep, best", [("largest", max), ("smallest", min)])
def test_equals_a_plain_count(spark, keep, best):
    rng = random.Random(3)
    opening = "The same opening of many documents, which is longer than the splitters are. "
    texts = ["", " ", "a", "A", "é", "é", opening, opening + "x", opening * 3000, opening * 3000 + "y", "a\nb", "\U0001F600"]
    rows = [(i, rng.choice(texts)) for i in range(300)] + [(1000 + i, "one hot text") for i in range(400)]
    rows += [(5, None), (None, "a"), (None, "only without id"), (None, "only without id"), (7, "tie"), (7, "tie"), (7, "other")]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], "doc_id long, text string, keep_id string, run int").repartition(7)
    assert sorted(map(tuple, same_texts(docs, keep).collect()), key=str) == plain(rows, best)


def test_normalised_texts(spark):
    docs = spark.createDataFrame([(1, " A b"), (2, "a b"), (3, "c")], "doc_id long, text string")
    got = same_texts(docs, normalise=F.lower(F.trim("text"))).collect()
    assert {r.doc_id: (r.keep_id, r.kept) for r in got} == {1: (1, True), 2: (1, False), 3: (3, True)}


def test_no_documents(spark):
    assert same_texts(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_whole_table(spark, sf0001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, document_copies(spark, sf0001).collect()), key=str) == plain(rows, max)
