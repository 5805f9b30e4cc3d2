"""The byte tagger: slopes against differences, accuracy on documents kept from training."""

import numpy as np

from pyspark.sql import functions as F

from casewatch.llm.language import TRAINING_DOCUMENTS, ByteTagger, Reader, document_languages, identify, train_tagger, training_rows


def test_slopes_equal_differences():
    rng = np.random.default_rng(0)
    tagger = ByteTagger(["a", "b", "c"], hidden=4)
    tagger.weights = {k: v.astype(np.float64) for k, v in tagger.weights.items()}
    data, labels = rng.integers(97, 101, (5, 6)).astype(np.uint8), rng.integers(0, 3, 5)
    slopes = tagger.slopes(data, labels)[1]
    for name, w in tagger.weights.items():
        at = tuple(rng.integers(0, n) for n in w.shape) if not name.startswith("in_") else (98, int(rng.integers(0, w.shape[1])))
        old, loss = w[at], []
        for change in (1e-3, -1e-3):
            w[at] = old + change
            loss.append(tagger.slopes(data, labels)[0])
        w[at] = old
        assert abs((loss[0] - loss[1]) / 2e-3 - slopes[name][at]) < 1e-3, name


def test_odd_texts(spark):
    rows = [("the cat and the dog", "en"), ("der Hund und die Katze", "de")] * 20
    reader = Reader(train_tagger(rows, 2000))
    assert [x[0] for x in reader.predict(["the dog and the cat", None, "½ ²", "12 -- 3", "die katze und der hund " * 5000])] == ["en", "und", "und", "und", "de"]
    docs = spark.createDataFrame([(1, "x", 1.0), (None, None, None)], "doc_id long, text string, score double")
    assert [r.lang_pred for r in identify(docs, None).collect()] == ["und", "und"]
    assert train_tagger([]) is None


def test_rare_languages_are_learned_from_large_tables(spark, scratch):
    # Made-up texts: two large languages, one with 1 in 10,000 documents, and one that mostly repeats a text.
    n = F.col("id")
    lang = F.when(n % 10_000 == 7, "cs").when(n % 100 == 8, "fi").when(n % 2 == 0, "en").otherwise("de")
    text = (F.when(lang == "cs", F.concat(F.lit("příliš žluťoučký kůň úpěl "), n)).when(lang == "fi", F.when(n < 5000, F.concat(F.lit("hyvää yötä kaikille "), n)).otherwise("hyvää päivää"))
            .when(lang == "en", F.concat(F.lit("the cat and the dog "), n)).otherwise(F.concat(F.lit("der Hund und die Katze "), n)))
    docs = spark.range(300_000).select(n.alias("doc_id"), text.alias("text"), lang.alias("lang"))
    drawn = {r.lang: r["count"] for r in training_rows(docs).groupBy("lang").count().collect()}
    assert drawn["cs"] == 30 and drawn["fi"] == 51 and all(600 < drawn[k] < 900 for k in ("en", "de"))
    assert sum(drawn.values()) < TRAINING_DOCUMENTS
    docs.write.parquet(f"{scratch}/languages/documents.parquet")
    found = document_languages(spark, f"{scratch}/languages").join(docs, "doc_id").where("lang = 'cs'").collect()
    assert {r.lang_pred for r in found} == {"cs"}


def test_accuracy_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    rows = document_languages(spark, sf001).join(docs, "doc_id").where("held_out and lang_pred != 'und'").collect()
    assert len(rows) > 100 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)
