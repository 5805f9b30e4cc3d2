"""The stages one after the other on the sample documents."""

from corpus_pipeline import STAGES, run


def test_each_stage_takes_effect(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    docs = docs.union(docs.where("doc_id % 7 = 0"))
    sizes = []
    for _, stage in STAGES[:-1]:
        out = stage(spark, docs, sf0001)
        assert out.columns == docs.columns
        sizes.append((docs.count(), out.count()))
        docs = out
    (all_docs, good), (_, deduped), (_, single), (_, redacted) = sizes
    assert all_docs > good == deduped > single == redacted
    assert docs.select("doc_id").distinct().count() == redacted
    assert docs.where("text rlike '\\\\[secret\\\\]'").count() > 0
    assert docs.where("text rlike 'AKIA[A-Z0-9]{14}'").count() == 0


def test_run_packs_what_is_left(spark, sf0001):
    rows = run(spark, sf0001).collect()
    assert rows and all(r.offset + r.length <= 2048 for r in rows)
