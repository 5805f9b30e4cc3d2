"""Alerts on addresses that still pull an order after it was added to a security case."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.functions.columns import day_key
from casewatch.operators import trends as tr
from casewatch.plans.context import JobContext
from casewatch.sources.tables import CASE_ORDERS, ORDER_EVENTS, read_source_stream
from casewatch.streaming.log import StreamLog
from casewatch.streaming.upkeep import query_name, run_stream, stream_home

LATE_PULLS = "case_id bigint, order_id bigint, src_ip string, event_id bigint, event_time timestamp_ntz"


def open_case_pulls_stream(spark: SparkSession, source_dir: str, out_root: str | None = None, case_delay: str | None = None,
                           max_files_per_trigger: int | None = None, processing_time: str | None = None) -> DataFrame:
    """Per case, order and address: pulls of the order on days after it was added to the case, so that an open leak is closed.

    Both tables are streams, joined by order as rows arrive, in any order; each
    micro-batch logs its alerts. An order added to a case again, with an
    earlier or later day, only finds further pulls or the same ones.

    Pulls wait in the join's state for cases to come. ``case_delay`` (such as
    ``"90 days"``) says how long after its day a case row may arrive; older
    pulls then leave the state, and case rows that are later still are ignored.
    """
    ctx = JobContext(spark, source_dir, out_root)
    home = stream_home(ctx, "open_case_pulls")
    pulls = tr.web_order_pulls(read_source_stream(spark, source_dir, ORDER_EVENTS, max_files_per_trigger))
    pulls = pulls.where("dst_addr is not null and order_id is not null").select("order_id", F.col("dst_addr").alias("src_ip"), "event_id", "event_time")
    cases = read_source_stream(spark, source_dir, CASE_ORDERS, max_files_per_trigger).where("order_id is not null")
    cases = cases.select("case_id", F.col("order_id").alias("case_order"), F.to_timestamp("ds", "yyyyMMdd").alias("added"))
    pulls = pulls.withColumn("pulled", F.col("event_time").cast("timestamp"))
    if case_delay:
        cases = cases.withWatermark("added", case_delay)
    later = F.col("pulled") >= F.col("added") + F.expr("interval 1 day")
    found = pulls.join(cases, (F.col("order_id") == F.col("case_order")) & later)
    found = found.select("case_id", "order_id", "src_ip", "event_id", "event_time", day_key("event_time").alias("ds"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        StreamLog(batch.sparkSession, f"{home}/pulls", LATE_PULLS).add(batch, batch_id)

    run_stream(found, f"{home}/checkpoint", sink, query_name(ctx, "open_case_pulls"), processing_time, output_mode="append")
    alerts = StreamLog(spark, f"{home}/pulls", LATE_PULLS).read().groupBy("case_id", "order_id", "src_ip")
    return alerts.agg(F.count_distinct("event_id").alias("pulls"), F.min("event_time").alias("first_pull"), F.max("event_time").alias("last_pull"))
