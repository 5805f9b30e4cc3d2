"""A dated history of app titles and shop names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewatch.operators.alerts import days_before
from casewatch.plans import schemas
from casewatch.plans.context import JobContext
from casewatch.sources.sinks import write_days
from casewatch.sources.tables import CASE_CALLS

DAILY_TABLE = "daily_names"
HISTORY_TABLE = "name_history"


def daily_names(calls: DataFrame) -> DataFrame:
    """The name of each app and seller on each load day: (ds, kind, id, name), by most distinct orders, then the greatest."""
    named = lambda kind, key, name: F.struct(F.lit(kind).alias("kind"), F.col(key).cast("string").alias("id"), F.trim(name).alias("name"))
    rows = calls.select("ds", "order_id", F.explode(F.array(named("app", "appkey", "title"), named("seller", "seller_id", "seller_nick"))).alias("x"))
    rows = rows.select("ds", "order_id", "x.*").where("id is not null and name != ''").distinct()
    counts = rows.groupBy("ds", "kind", "id", "name").agg(F.count("order_id").alias("n"))
    return counts.groupBy("ds", "kind", "id").agg(F.max(F.struct("n", "name")).alias("best")).select("ds", "kind", "id", F.col("best.name").alias("name"))


def name_periods(names: DataFrame) -> DataFrame:
    """Periods (kind, id, name, valid_from, valid_to) from one name per id and day; the last one is open."""
    by_id = Window.partitionBy("kind", "id").orderBy("ds")
    starts = names.withColumn("before", F.lag("name").over(by_id)).where("before is null or before != name")
    return starts.select("kind", "id", "name", F.col("ds").alias("valid_from"), days_before(F.lead("ds").over(by_id), 1).alias("valid_to"))


def name_history(spark: SparkSession, source_dir: str, days: list[str] | None = None, out_root: str | None = None) -> DataFrame:
    """Merges load ``days`` (all by default) into the stored names and returns each app's and seller's names with their periods.

    A day's names depend on that day's calls alone, so merging it again, or in
    another order, changes nothing. The history is stored under its latest day.
    """
    ctx = JobContext(spark, source_dir, out_root)
    calls = ctx.table(CASE_CALLS)
    days = days or sorted(r.ds for r in calls.select("ds").distinct().collect())
    write_days(ctx.store, daily_names(calls.where(F.col("ds").isin(days))), DAILY_TABLE, schemas.DAILY_NAMES, days)
    latest = max(ctx.store.partitions(DAILY_TABLE, schemas.DAILY_NAMES), default=None)
    if latest is None:
        return name_periods(ctx.store.read_table(DAILY_TABLE, schemas.DAILY_NAMES))
    ctx.store.overwrite_partition(name_periods(ctx.store.read_table(DAILY_TABLE, schemas.DAILY_NAMES)), HISTORY_TABLE, schemas.NAME_HISTORY, latest)
    return ctx.store.read_partition(HISTORY_TABLE, schemas.NAME_HISTORY, latest).drop("ds")
