"""Prepares a corpus for training: bad, repeated and secret text goes, the rest is packed into sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.llm.jaccard_join import one_of_each
from casewatch.llm.line_dedup import LineIndex
from casewatch.llm.packing import pack_documents
from casewatch.llm.secret_scan import redact, secrets
from casewatch.llm.storage import corpus_table, written
from casewatch.llm.text_quality import assess, trusted_documents
from casewatch.llm.tokenizing import tokenizer_file


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with n_chars of the present text, in the order of ``columns``."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that break the quality rules."""
    return assess(docs, trusted_documents(spark, source_dir)).where("kept").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Takes lines that many documents share out of all but one."""
    return _with_text(LineIndex.empty(spark).insert(docs).dedup(docs), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each class of similar texts."""
    return one_of_each(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replaces credentials in the texts by a mark."""
    found = docs.withColumn("__found", secrets(F.col("text")))
    return _with_text(found.withColumn("text", redact(F.col("text"), F.col("__found"))), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Places every document's tokens in training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the documents, each to what the one before it wrote."""
    docs = corpus_table(spark, source_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, source_dir)
