"""Finds documents with equal texts by sorting them by content.

Sampled splitters deal the texts over ordered partitions, an external sort
puts equal texts side by side, and each text is compared in full with the one
before it. The splitters hold a text's opening characters, its digest and its
id: so they stay short however long the texts are, and texts that share an
opening, or a third of all rows that are copies of one text, still spread over
many tasks. A run of copies that was cut between partitions is joined again by
comparing the last text of one with the first of the next.

NULL texts count as empty. Of rows with the same text and id only one stays;
rows without an id stay only if no copy has one. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.llm.storage import corpus_table, written

#: Characters of a text that take part in its place among the partitions, before its digest decides.
OPENING = 64

_RUNS = pa.schema([("part", pa.int32()), ("run", pa.int64()), ("doc_id", pa.int64()), ("text_sha256", pa.string()),
                   ("first", pa.bool_()), ("edge", pa.string())])


def number_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers the runs of equal texts in one sorted partition (doc_id, text, text_sha256).

    ``first`` marks the first row of each id in a run. ``edge`` holds the text
    of the partition's first row and, in one more row without ``first``, of its
    last row.
    """
    part, run, before = TaskContext.get().partitionId(), 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        text, ids = pa.chunked_array([batch.column("text")]), pa.chunked_array([batch.column("doc_id")])
        start = (text[:1], ids[:1]) if before is None else before
        earlier_text = pa.chunked_array([*start[0].chunks, *text[:-1].chunks], pa.string())
        earlier_id = pa.chunked_array([*start[1].chunks, *ids[:-1].chunks], pa.int64())
        new_text = pc.not_equal(text, earlier_text)
        same_id = pc.or_(pc.fill_null(pc.equal(ids, earlier_id), False), pc.and_(pc.is_null(ids), pc.is_null(earlier_id)))
        first = pc.or_(new_text, pc.invert(same_id)).combine_chunks()
        edge = pa.nulls(batch.num_rows, pa.string())
        if before is None:
            first = pa.concat_arrays([pa.array([True]), first[1:]])
            edge = pa.concat_arrays([pa.array([text[0].as_py()], pa.string()), edge[1:]])
        runs = pc.add(pc.cumulative_sum(pc.cast(new_text, pa.int64())), run).combine_chunks()
        run, before = runs[-1].as_py(), (text[-1:], ids[-1:])
        yield pa.RecordBatch.from_arrays([pa.array([part] * batch.num_rows, pa.int32()), runs, batch.column("doc_id"), batch.column("text_sha256"), first, edge], schema=_RUNS)
    if before is not None:
        yield pa.RecordBatch.from_pylist([{"part": part, "run": run, "edge": before[0][0].as_py()}], _RUNS)


def continued_runs(runs: DataFrame) -> dict[int, tuple[int, int]]:
    """Where the first run of a partition goes on with the last run of the one before it: its part -> (part, run) of the whole run's start.

    Only one row per partition reaches the driver.
    """
    edges = runs.where("edge is not null").groupBy("part").agg(
        F.max_by("edge", F.col("first").isNotNull()).alias("head"), F.min_by("edge", F.col("first").isNotNull()).alias("tail"), F.max("run").alias("last"))
    edges = written(edges, "partition-edges")
    last = dict(edges.select("part", "last").collect())
    parts = sorted(last)
    after = runs.sparkSession.createDataFrame(list(zip(parts[1:], parts)), "part int, previous int")
    tails = edges.select(F.col("part").alias("previous"), F.col("tail").alias("closing"))
    same = {r.part: r.previous for r in edges.join(after, "part").join(tails, "previous").where("head = closing").select("part", "previous").collect()}
    starts: dict[int, tuple[int, int]] = {}
    for part in sorted(same):
        previous = same[part]
        starts[part] = starts[previous] if previous in starts and last[previous] == 0 else (previous, last[previous])
    return starts


def same_texts(docs: DataFrame, keep: str = "smallest", normalise: Column | None = None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when ``normalise`` (by default the text as it is) makes
    them identical. The row with the ``smallest`` or ``largest`` doc_id stays.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', got {keep!r}")
    text = F.coalesce(F.col("text") if normalise is None else normalise, F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text")).withColumn("text_sha256", F.sha2("text", 256))
    order = [F.substring("text", 1, OPENING), F.col("text_sha256"), F.col("doc_id")]
    runs = written(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        number_runs, "part int, run long, doc_id long, text_sha256 string, first boolean, edge string"), "text-runs")
    starts = [(part, 0, *start) for part, start in continued_runs(runs).items()]
    moved = runs.sparkSession.createDataFrame(starts, "part int, run long, group_part int, group_run long")
    rows = runs.where("first is not null").drop("edge")
    best = (F.min if keep == "smallest" else F.max)("doc_id")
    # A run lies within one partition, so no task gets more of a hot text than its share.
    sizes = rows.groupBy("part", "run").agg(F.count("*").alias("rows"), best.alias("doc_id")).join(F.broadcast(moved), ["part", "run"], "left")
    sizes = sizes.withColumns({"group_part": F.coalesce("group_part", "part"), "group_run": F.coalesce("group_run", "run")})
    groups = sizes.groupBy("group_part", "group_run").agg(F.sum("rows").alias("group_size"), best.alias("keep_id"))
    groups = sizes.select("part", "run", "group_part", "group_run").join(groups, ["group_part", "group_run"])
    kept = F.col("first") & F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return rows.join(groups, ["part", "run"]).select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays, the one with the largest id."""
    return same_texts(corpus_table(spark, source_dir, "documents"), keep="largest")
