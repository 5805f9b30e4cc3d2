"""Alerts raised while the day still runs, as soon as an address reaches a limit of the traffic report."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.functions.columns import shift_day
from casewatch.operators import trends as tr
from casewatch.operators.limits import limits_reached
from casewatch.plans import schemas
from casewatch.plans.context import JobContext
from casewatch.sources.sinks import TableStore, write_days
from casewatch.sources.tables import ORDER_EVENTS, read_source_stream
from casewatch.streaming.log import StreamLog
from casewatch.streaming.upkeep import query_name, run_stream, stream_home

#: Distinct orders, sellers and new sellers of an address in a day that raise an alert.
LIMITS = {"orders": 5000, "sellers": 800, "new_sellers": 50}

SEEN = "src_ip string, kind string, id bigint, time timestamp_ntz"
KEYS = ["ds", "src_ip", "rule"]


def first_seen(pulls: DataFrame) -> DataFrame:
    """When each order and each seller was first pulled by an address on a day: (ds, src_ip, kind, id, time)."""
    things = F.explode(F.array(F.struct(F.lit("order").alias("kind"), F.col("order_id").alias("id")),
                               F.struct(F.lit("seller").alias("kind"), F.col("owner_id").alias("id")))).alias("x")
    rows = pulls.where("dst_addr is not null").select("ds", F.col("dst_addr").alias("src_ip"), F.col("event_time").alias("time"), things)
    return rows.where("x.id is not null").groupBy("ds", "src_ip", "x.kind", "x.id").agg(F.min("time").alias("time"))


def earliest(seen: DataFrame) -> DataFrame:
    return seen.groupBy("ds", "src_ip", "kind", "id").agg(F.min("time").alias("time"))


def early_alerts(seen: DataFrame, limits: Mapping[str, int] = LIMITS) -> DataFrame:
    """Alerts (ds, src_ip, rule, total, reached_at) of all days in ``seen``; new sellers also need the day before."""
    sellers, orders = seen.where("kind = 'seller'"), seen.where("kind = 'order'")
    yesterday = sellers.select(tr.next_day("ds").alias("ds"), "src_ip", "id")
    by_rule = {"orders": orders, "sellers": sellers, "new_sellers": sellers.join(yesterday, ["ds", "src_ip", "id"], "left_anti")}
    rows = None
    for rule, limit in limits.items():
        some = by_rule[rule].select("ds", "src_ip", F.lit(rule).alias("rule"), F.lit(limit).alias("limit"), "time")
        rows = some if rows is None else rows.unionByName(some)
    return limits_reached(rows, KEYS)


def ip_early_alerts_stream(spark: SparkSession, source_dir: str, out_root: str | None = None, limits: Mapping[str, int] = LIMITS,
                           max_files_per_trigger: int | None = None, processing_time: str | None = None) -> DataFrame:
    """Streaming alerts per address, day and rule, with the moment the limit was reached.

    Each micro-batch logs when it first saw an order or seller and then recomputes the alerts of the days it touched and of the
    days after them. First times only ever move back, so rows may arrive late,
    repeatedly or in any order, and a batch that is replayed after a stop
    writes the same log and alerts again. No row is held in streaming state.
    """
    ctx = JobContext(spark, source_dir, out_root)
    home, table = stream_home(ctx, "ip_early_alerts"), "ip_early_alerts"
    pulls = tr.web_order_pulls(read_source_stream(spark, source_dir, ORDER_EVENTS, max_files_per_trigger))

    def sink(batch: DataFrame, batch_id: int) -> None:
        log = StreamLog(batch.sparkSession, f"{home}/seen", SEEN, fold=earliest)
        days = log.add(first_seen(batch), batch_id)
        if days:
            after = sorted({*days, *(shift_day(d, 1) for d in days)})
            seen = log.read(sorted({*after, *(shift_day(d, -1) for d in after)}))
            write_days(TableStore(batch.sparkSession, ctx.store.root), early_alerts(seen, limits).where(F.col("ds").isin(after)), table, schemas.IP_EARLY_ALERTS, after)

    run_stream(pulls, f"{home}/checkpoint", sink, query_name(ctx, "ip_early_alerts"), processing_time, output_mode="append")
    return ctx.store.read_table(table, schemas.IP_EARLY_ALERTS).select(*KEYS, "total", "reached_at")
