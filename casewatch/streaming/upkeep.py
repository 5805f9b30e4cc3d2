"""Streaming upkeep of the counts behind the daily jobs.

Each job reads a source table as a stream of appended files. Every micro-batch
logs what it saw under its own name and recomputes from the log what it
touched, so a batch that runs again after a stop writes the same rows again: a
restart neither loses nor double-counts any.

By default a job runs with an ``availableNow`` trigger: everything that has
arrived is processed, then the query stops, so scheduling it keeps the outputs
current. Given ``processing_time`` (such as ``"1 minute"``), the query keeps
running in the background under a stable name (see ``spark.streams.active``)
after it has processed what is already there.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.functions.columns import shift_day
from casewatch.operators import trends as tr
from casewatch.plans import schemas
from casewatch.plans.context import JobContext
from casewatch.plans.incremental import priors_from_counts
from casewatch.plans.traffic import owner_pairs
from casewatch.sources.sinks import TableStore, write_days
from casewatch.sources.tables import CASE_CALLS, ORDER_EVENTS, read_source_stream
from casewatch.streaming.log import StreamLog

PULLS = "dst_addr string, owner_id bigint, event_id bigint, order_id bigint"
PAIRS = "dst_addr string, owner_id bigint"
COUNTS = "seller_id bigint, appkey string, app_so_cnt bigint"
COUNT_BUCKETS = 16


def stream_home(ctx: JobContext, name: str) -> str:
    return ctx.store.location(f"_streams/{query_name(ctx, name)}")


def query_name(ctx: JobContext, name: str) -> str:
    tag = hashlib.sha1(ctx.source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{name}_{tag}"


def run_stream(df: DataFrame, checkpoint: str, sink, name: str, processing_time: str | None,
         output_mode: str = "update") -> None:
    writer = (df.writeStream.queryName(name).outputMode(output_mode)
              .option("checkpointLocation", checkpoint).foreachBatch(sink))
    if processing_time:
        writer.trigger(processingTime=processing_time).start().processAllAvailable()
    else:
        writer.trigger(availableNow=True).start().awaitTermination()


def latest_counts(counts: DataFrame) -> DataFrame:
    """The newest count of each pair: counts of distinct orders only grow."""
    return counts.groupBy("seller_id", "appkey", "bucket").agg(F.max("app_so_cnt").alias("app_so_cnt"))


def seller_app_counts_stream(spark: SparkSession, source_dir: str, out_root: str | None = None,
                             max_files_per_trigger: int | None = None, processing_time: str | None = None) -> DataFrame:
    """Streaming upkeep of per-(seller, app) distinct case orders and priors.

    The stream drops repeated (seller, app, order) facts in the state store
    and updates each pair's count; every micro-batch logs the new counts of the
    pairs it changed, and the largest count of a pair is its current one.
    """
    ctx = JobContext(spark, source_dir, out_root)
    home = stream_home(ctx, "seller_app_counts")
    calls = read_source_stream(spark, source_dir, CASE_CALLS, max_files_per_trigger)
    facts = calls.where(F.col("seller_id").isNotNull()).select("seller_id", "appkey", "order_id").dropDuplicates()
    counts = facts.groupBy("seller_id", "appkey").agg(F.count("order_id").alias("app_so_cnt"))
    bucket = F.pmod(F.xxhash64("seller_id", "appkey"), F.lit(COUNT_BUCKETS)).cast("string")
    log = lambda session: StreamLog(session, f"{home}/counts", COUNTS, "bucket", latest_counts)

    def sink(batch: DataFrame, batch_id: int) -> None:
        log(batch.sparkSession).add(batch.withColumn("bucket", bucket), batch_id)

    run_stream(counts, f"{home}/checkpoint", sink, query_name(ctx, "seller_app_counts"), processing_time)
    return priors_from_counts(log(spark).read().drop("bucket"))


def ip_owner_pairs_stream(spark: SparkSession, source_dir: str, out_root: str | None = None,
                          max_files_per_trigger: int | None = None, processing_time: str | None = None) -> DataFrame:
    """Streaming upkeep of the daily (address, seller) pair table.

    Pulls are logged by day, a redelivered event once, and each micro-batch
    rebuilds the pairs of the days it touched, late rows included.
    """
    ctx = JobContext(spark, source_dir, out_root)
    home, table = stream_home(ctx, "ip_owner_pairs"), "ip_owner_pairs_stream"
    pulls = tr.web_order_pulls(read_source_stream(spark, source_dir, ORDER_EVENTS, max_files_per_trigger))

    def sink(batch: DataFrame, batch_id: int) -> None:
        log = StreamLog(batch.sparkSession, f"{home}/pulls", PULLS)
        days = log.add(batch, batch_id)
        if days:
            write_days(TableStore(batch.sparkSession, ctx.store.root), owner_pairs(log.read(days)), table, schemas.IP_OWNER_PAIRS, days)

    run_stream(pulls.select("dst_addr", "owner_id", "event_id", "order_id", "ds"), f"{home}/checkpoint", sink,
               query_name(ctx, "ip_owner_pairs"), processing_time, output_mode="append")
    return ctx.store.read_table(table, schemas.IP_OWNER_PAIRS).select("ds", "src_ip", "owner_id", "events", "orders")


def ip_new_owners_stream(spark: SparkSession, source_dir: str, out_root: str | None = None,
                         max_files_per_trigger: int | None = None, processing_time: str | None = None) -> DataFrame:
    """Continuously maintained count per (day, address) of sellers not reached the day before.

    Distinct (day, address, seller) pairs are logged by day; the counts of the
    days a micro-batch touches, and of the days after them (a late pair for
    day d − 1 can remove a seller from day d), are recomputed and overwritten.
    """
    ctx = JobContext(spark, source_dir, out_root)
    home, table = stream_home(ctx, "ip_new_owners"), "ip_new_owners_stream"
    pulls = tr.web_order_pulls(read_source_stream(spark, source_dir, ORDER_EVENTS, max_files_per_trigger))

    def sink(batch: DataFrame, batch_id: int) -> None:
        log = StreamLog(batch.sparkSession, f"{home}/pairs", PAIRS)
        touched = log.add(batch, batch_id)
        if touched:
            affected = sorted({*touched, *(shift_day(d, 1) for d in touched)})
            known = log.read(sorted({*affected, *(shift_day(d, -1) for d in affected)}))
            new = tr.new_members(known).select(F.col("dst_addr").alias("src_ip"), "new_owner_cnt", "ds")
            write_days(TableStore(batch.sparkSession, ctx.store.root), new, table, schemas.IP_NEW_OWNERS, affected)

    run_stream(pulls.select("dst_addr", "owner_id", "ds"), f"{home}/checkpoint", sink, query_name(ctx, "ip_new_owners"),
               processing_time, output_mode="append")
    return ctx.store.read_table(table, schemas.IP_NEW_OWNERS).select("ds", "src_ip", "new_owner_cnt")
