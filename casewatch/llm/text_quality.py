"""Quality rules: fixed limits on a text's form, and how much it reads like trusted text.

Each word contributes one feature, the hashed pair of its own ending and the
ending of the word before it. Trusted documents and the whole corpus each give
a multinomial over these features. A document's score is its log-likelihood
ratio between the two, divided by its length; every document at or above a
fixed threshold stays. Everything here is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.llm.expressions import SPACES, let, words
from casewatch.llm.storage import corpus_table, sampled, written

#: Hash buckets of the multinomials.
BUCKETS = 16384
#: Trusted documents that are counted, about; the corpus counts cover every document.
TRUSTED_DOCUMENTS = 20_000
#: Words added to a text's length, so that a few words don't decide about a short text.
LENGTH_PRIOR = 20
#: Weight of an even spread over the buckets that smooths both multinomials.
SMOOTHING = 0.1
#: Lowest score of a document that stays.
MIN_SCORE = -0.13


def ending_pairs(ws: Column) -> Column:
    """The bucket of each word's ending (two characters) with the ending before it."""
    def bucket(w: Column, i: Column) -> Column:
        before = F.when(i > 0, F.substring(F.get(ws, i - 1), -2, 2)).otherwise("")
        return F.pmod(F.xxhash64(before, F.substring(w, -2, 2)), F.lit(BUCKETS)).cast("int")
    return F.transform(ws, bucket)


def repeated_words(ws: Column, width: int = 5) -> Column:
    """How many words lie in windows of ``width`` words that occur twice or more in the text."""
    def covered(windows: Column) -> Column:
        # Equal windows are neighbours once sorted; the stretches that they cover are then added up in text order.
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(ordered, lambda s: F.filter(
            F.transform(s, lambda x, k: F.when((x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"]), x["i"])),
            lambda i: i.isNotNull()))
        nothing = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(F.sort_array(starts), nothing, lambda a, i: F.struct(
            (i + width).alias("end"), (a["n"] + i + width - F.greatest(i, a["end"])).alias("n")), lambda a: a["n"])

    def in_windows(hashes: Column) -> Column:
        last = F.size(hashes) - width
        windows = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(width)]))
        return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))

    return F.when(F.size(ws) < width, 0).otherwise(let(F.transform(ws, lambda w: F.xxhash64(w)), in_windows)).cast("long")


def measures(text: Column) -> Column:
    """The form of a text as a struct of counts, with its features; a NULL text has no words."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(f"[^{SPACES}]"))
    return let(words(text), lambda ws: F.struct(
        F.size(ws).cast("long").alias("n_words"),
        F.length(F.array_join(ws, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(ws).alias("n_repeat_words"),
        ending_pairs(ws).alias("features")))


def ratio_weights(measured: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row, one array: per bucket, the log ratio of its shares in trusted and in all documents.

    Without trusted documents every weight is 0.
    """
    some = sampled(trusted.select("doc_id").distinct(), "doc_id", TRUSTED_DOCUMENTS)
    known = F.broadcast(some.withColumn("is_trusted", F.lit(1)))  # at most twice TRUSTED_DOCUMENTS ids
    features = measured.join(known, "doc_id", "left").select(F.explode("measures.features").alias("bucket"), "is_trusted")
    counts = features.groupBy("bucket").agg(F.count("*").alias("corpus"), F.count("is_trusted").alias("trusted"))
    every = measured.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    counts = every.join(counts, "bucket", "left").na.fill(0)
    rows = counts.agg(F.sort_array(F.collect_list(F.struct("bucket", "corpus", "trusted"))).alias("c"), F.sum("corpus").alias("n"), F.sum("trusted").alias("t"))
    share = lambda count, total: F.log(count / total + SMOOTHING / BUCKETS)
    return rows.select(F.transform("c", lambda x: F.when(F.col("t") > 0, share(x["trusted"], F.col("t")) - share(x["corpus"], F.col("n"))).otherwise(0.0)).alias("weights"))


def assess(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) with their counts, score, base_failed and kept.

    ``trusted`` lists ids of documents known to be good; a trusted id that
    repeats in ``docs`` counts each time. NULL and empty texts have no words
    and fail. Columns of ``docs`` named like a result are replaced.
    """
    found = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    measured = written(docs.withColumn("measures", measures(F.col("text"))), "quality-measures")
    weights = ratio_weights(measured.select("doc_id", "measures"), trusted).scalar()
    total = F.aggregate("measures.features", F.lit(0.0), lambda a, b: a + F.get(F.col("weights"), b))
    short = F.col("n_words") < 10
    return (measured.withColumns({c: F.col(f"measures.{c}") for c in found}).withColumn("weights", weights)
            .withColumn("score", total / (F.col("n_words") + LENGTH_PRIOR)).drop("measures", "weights")
            .withColumn("base_failed", short | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= MIN_SCORE)))


def trusted_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids of documents labelled good and not toxic."""
    return corpus_table(spark, source_dir, "labels").where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = corpus_table(spark, source_dir, "documents").select("doc_id", "text")
    return assess(docs, trusted_documents(spark, source_dir)).drop("text")
