"""Jobs that tell how addresses work together and where leaked orders go."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.operators.overlap import overlap_groups
from casewatch.operators.trends import WEB_ORDER_PULLS, web_order_pulls
from casewatch.plans import schemas
from casewatch.plans.context import JobContext
from casewatch.sources.sinks import cut_lineage, write_days
from casewatch.sources.tables import CASE_CALLS, CATALOG, IP_DAILY, IP_SERIES, ORDER_EVENTS, source_path


def ip_crawler_groups(spark: SparkSession, source_dir: str, min_shared: int = 5, min_part_tenths: int = 3,
                      event_filter: Mapping[str, str] = WEB_ORDER_PULLS) -> DataFrame:
    """Addresses that pull the same orders, with what each group pulls together on its busiest day.

    Two addresses belong together if they share ``min_shared`` orders and
    ``min_part_tenths`` tenths of the orders of the one with fewer. A crawler
    spread over addresses so shows its true volume, which each alone hides.
    """
    pulls = web_order_pulls(JobContext(spark, source_dir).table(ORDER_EVENTS), event_filter)
    pulls = pulls.where("dst_addr is not null and order_id is not null").select(F.col("dst_addr").alias("key"), F.col("order_id").alias("item"), "owner_id", "ds")
    items = cut_lineage(pulls.select("key", "item").distinct())
    groups = cut_lineage(overlap_groups(items, min_shared, min_part_tenths).withColumnRenamed("node", "key"))
    orders = items.join(groups, "key").groupBy("group", "key").agg(F.count("*").alias("ip_orders"))
    members = groups.groupBy("group").agg(F.count("*").alias("members"))

    # Distinct rows first: a group can hold a crawler with a large part of all pulls.
    grouped = pulls.join(groups, "key")
    by_day = grouped.select("group", "ds", "item").distinct()
    all_orders = by_day.select("group", "item").distinct().groupBy("group").agg(F.count("*").alias("group_orders"))
    peak = lambda rows, name: rows.groupBy("group", "ds").agg(F.count("*").alias("n")).groupBy("group").agg(F.max("n").alias(name))
    owners = peak(grouped.where("owner_id is not null").select("group", "ds", "owner_id").distinct(), "peak_day_owners")
    found = orders.join(members, "group").join(all_orders, "group").join(peak(by_day, "peak_day_orders"), "group").join(owners, "group", "left")
    return found.select(F.col("key").alias("src_ip"), F.col("group").alias("group_id"), "members", "ip_orders", "group_orders",
                        "peak_day_orders", F.coalesce("peak_day_owners", F.lit(0)).alias("peak_day_owners"))


def ip_leak_suspects(spark: SparkSession, source_dir: str, deviations: float = 3, event_filter: Mapping[str, str] = WEB_ORDER_PULLS) -> DataFrame:
    """Addresses whose pulled orders end up in security cases more often than other pulled orders of the same sellers.

    If an address had drawn its orders of a seller at random, the case orders
    among them would follow from the seller's own share of case orders. An
    address is a suspect if it lies ``deviations`` standard deviations above that over all its sellers.
    """
    ctx = JobContext(spark, source_dir)
    pulls = web_order_pulls(ctx.table(ORDER_EVENTS), event_filter).select("dst_addr", "owner_id", "order_id").dropna().distinct()
    in_case = ctx.table(CASE_CALLS).where(F.col("order_id").isNotNull()).select("order_id").distinct().withColumn("case", F.lit(1))
    pulls = pulls.join(in_case, "order_id", "left")
    counted = lambda rows, *names: rows.agg(F.count("*").alias(names[0]), F.count("case").alias(names[1]))
    owners = counted(pulls.select("owner_id", "order_id", "case").distinct().groupBy("owner_id"), "n", "k")
    rows = counted(pulls.groupBy("dst_addr", "owner_id"), "m", "found").join(owners, "owner_id")
    n, k, m = (F.col(c).cast("double") for c in "nkm")
    variance = F.when(n > 1, m * k * (n - m) * (n - k) / (n * n * (n - 1))).otherwise(0.0)
    found = rows.groupBy("dst_addr").agg(F.sum("m").alias("orders"), F.sum("found").alias("case_orders"), F.sum(m * k / n).alias("expected"), F.sqrt(F.sum(variance)).alias("spread"))
    suspect = (F.col("spread") > 0) & (F.col("case_orders") > F.col("expected") + deviations * F.col("spread"))
    return found.select(F.col("dst_addr").alias("src_ip"), "orders", "case_orders", "expected", "spread", suspect.alias("is_suspect"))


def ip_summary_build(spark: SparkSession, source_dir: str, out_root: str | None = None, event_filter: Mapping[str, str] = WEB_ORDER_PULLS) -> DataFrame:
    """Builds the daily address summaries and their series from the access events, one partition per day.

    Both are stored as the catalog tables that the traffic report reads, beside
    a view of the events, so the report runs with the output database as its source.
    """
    ctx = JobContext(spark, source_dir, out_root)
    pulls = web_order_pulls(ctx.table(ORDER_EVENTS), event_filter).where(F.col("dst_addr").isNotNull())
    things = F.explode(F.array(F.struct(F.lit("order").alias("kind"), F.col("order_id").alias("id")), F.struct(F.lit("seller").alias("kind"), F.col("owner_id").alias("id"))))
    things = pulls.select("ds", F.col("dst_addr").alias("src_ip"), things.alias("x")).distinct()
    count = lambda kind: F.count(F.when(F.col("x.kind") == kind, F.col("x.id")))
    unknown = lambda name, kind: F.lit(None).cast(kind).alias(name)
    daily = things.groupBy("ds", "src_ip").agg(count("order").alias("order_id_cnt_uv"), count("seller").alias("owner_id_cnt"))
    daily = daily.select("src_ip", unknown("city", "string"), "order_id_cnt_uv", "owner_id_cnt", unknown("diff_owner_cnt", "long"), unknown("max_order_url", "string"), "ds")
    days = sorted(r.ds for r in ctx.table(ORDER_EVENTS).select("ds").distinct().collect())
    write_days(ctx.store, daily, IP_DAILY, schemas.IP_DAILY, days)
    stored = ctx.store.read_table(IP_DAILY, schemas.IP_DAILY)
    series = stored.select("src_ip", F.col("ds").alias("event_date"), F.col("order_id_cnt_uv").cast("string").alias("order_id_cnt_uv"), "ds")
    write_days(ctx.store, series, IP_SERIES, schemas.IP_SERIES, days)
    events = f"{source_dir.removeprefix(CATALOG)}.{ORDER_EVENTS}" if source_dir.startswith(CATALOG) else f"parquet.`{source_path(source_dir, ORDER_EVENTS)}`"
    spark.sql(f"CREATE OR REPLACE VIEW {ctx.store.qualified(ORDER_EVENTS)} AS SELECT * FROM {events}")
    return stored.select(*[f.name for f in schemas.IP_DAILY.fields], "ds")
