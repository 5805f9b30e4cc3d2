"""Quality measures against plain Python, and the verdict on made-up texts."""

import random
import re
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from casewatch.llm.text_quality import assess, document_quality, measures

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    ws = WORD.findall(text or "")
    windows = [tuple(ws[i:i + 5]) for i in range(len(ws) - 4)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    inside = {i + k for i, w in enumerate(windows) if w in often for k in range(5)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(ws), sum(map(len, ws)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t", "a b c d e a b c d e", "x " * 40, "é\xa0ü #|\nsame\nsame\n \n \nsame", "b " * 30_000]
    texts += [" ".join(rng.choices("abc", k=rng.randint(1, 60))) + rng.choice(["", "\na\na"]) for _ in range(80)]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", measures(F.col("text")).alias("m")).collect()
    for i, m in rows:
        assert tuple(m)[:5] == plain(texts[i]), texts[i]
        assert len(m.features) == m.n_words


def test_verdict_covers_every_row(spark):
    # Texts made up for the test.
    good, bad = "the house stands near the river and the people walk there every day ", "the*** house### near%%% river&&& people*** walk### day%%% there$$$ stands&&& every*** "
    texts = {i: " ".join(random.Random(i).sample((bad if i % 5 == 0 else good).split() * 8, 70)) for i in range(1, 60)}
    docs = spark.createDataFrame([*[(i, t, 1.0) for i, t in texts.items()], (None, None, 1.0), (1, texts[1], 2.0), (99, "", None)], "doc_id long, text string, score double")
    trusted = spark.createDataFrame([(i,) for i in texts if i % 5 and i < 40] + [(None,)], "doc_id long")
    rows = assess(docs, trusted).collect()
    assert len(rows) == len(texts) + 3
    for r in rows:
        if r.doc_id in texts:
            assert r.base_failed or r.kept == (r.doc_id % 5 > 0)
        else:
            assert r.base_failed and not r.kept
    assert all(r.kept != r.base_failed for r in assess(docs, trusted.limit(0)).collect())
    assert assess(docs.limit(0), trusted).collect() == []


def test_verdict_agrees_with_labels(spark, sf001):
    kept = {r.doc_id: r.kept for r in document_quality(spark, sf001).collect()}
    labels = duckdb.sql(f"select doc_id, quality from '{sf001}/labels.parquet' where quality is not null").fetchall()
    for quality in (0, 1):
        of = [kept[i] == bool(quality) for i, q in labels if q == quality]
        assert sum(of) >= 0.97 * len(of), (quality, sum(of), len(of))
