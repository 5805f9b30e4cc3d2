"""Builds the case-share snapshots behind the app alerts, and tries the alert rules with other thresholds."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.functions.columns import DAY_FORMAT, day_key, day_range, day_start, rounded_units, shift_day
from casewatch.operators import alerts as al
from casewatch.plans import schemas
from casewatch.plans.alerts import FIRST_DAY, FIRST_PARTY_APPS, LAST_DAY
from casewatch.plans.cases import case_order_ids, fault_apps
from casewatch.plans.context import JobContext
from casewatch.sources.sinks import write_days
from casewatch.sources.tables import APP_CASE_REPORT, CASE_CALLS, CASE_FINDINGS

#: Event days that a snapshot holds, up to the day before it.
SNAPSHOT_DAYS = 7


def _snapshots_from(first_loaded: DataFrame, first: str, last: str) -> DataFrame:
    """Repeats counts (event_date, ds = day first loaded, ...) for each snapshot from ``first`` to ``last`` that sees them."""
    day = lambda c: F.to_date(c, DAY_FORMAT)
    start = F.greatest(day("ds"), F.date_add(day("event_date"), 1), day(F.lit(first)))
    end = F.least(F.date_add(day("event_date"), SNAPSHOT_DAYS), day(F.lit(last)))
    rows = first_loaded.withColumns({"start": start, "end": end}).where("start <= end")
    return rows.withColumn("ds", F.explode(F.transform(F.sequence("start", "end"), lambda d: F.date_format(d, DAY_FORMAT)))).drop("start", "end")


def case_report_rows(calls: DataFrame, first: str, last: str) -> DataFrame:
    """Snapshot rows of each day from ``first`` to ``last``: every app's share of the case orders of the seven days before.

    An order is counted on the day its first call was loaded, and these counts,
    not the calls, are repeated for the snapshots that include them.
    """
    calls = calls.where(F.col("order_id").isNotNull() & (F.col("ds") <= last) & (F.col("gmt_create") >= day_start(shift_day(first, -SNAPSHOT_DAYS))) & (F.col("gmt_create") < day_start(last)))
    calls = calls.select(day_key("gmt_create").alias("event_date"), "appkey", "title", "order_id", "seller_id", "ds")

    def first_counts(rows: DataFrame, keys: list[str], item: str, name: str) -> DataFrame:
        firsts = rows.where(F.col(item).isNotNull()).groupBy(*keys, item).agg(F.min("ds").alias("ds"))
        return firsts.groupBy(*keys, "ds").agg(F.count("*").alias(name))

    app = ["event_date", "appkey", "title"]
    counts = first_counts(calls, app, "order_id", "orders").unionByName(first_counts(calls, app, "seller_id", "sellers"), allowMissingColumns=True)
    apps = _snapshots_from(counts, first, last).groupBy("ds", *app).agg(F.sum("orders").alias("orders"), F.coalesce(F.sum("sellers"), F.lit(0)).alias("sellers"))
    total = _snapshots_from(first_counts(calls, ["event_date"], "order_id", "total"), first, last).groupBy("ds", "event_date").agg(F.sum("total").alias("total"))
    units = rounded_units("orders", "total", 4)
    share = F.concat(F.floor(units / 100).cast("string"), F.lit("."), F.lpad((units % 100).cast("string"), 2, "0"), F.lit("%"))
    unknown = [F.lit(None).cast("string").alias(c) for c in ("earliest_call_time", "avg_call_time", "median_call_time")]
    return apps.join(total, ["ds", "event_date"]).select(
        *app, F.col("orders").alias("appkey_total_order_day"), F.col("total").alias("total_order_day"), share.alias("caseo_ratio"),
        F.col("sellers").alias("total_seller_day"), *unknown, "ds")


def app_case_report_build(spark: SparkSession, source_dir: str, first: str = FIRST_DAY, last: str = LAST_DAY, out_root: str | None = None) -> DataFrame:
    """Builds the daily case-share snapshots from the case calls, one partition per snapshot day.

    They are stored as the catalog table that the alert jobs read, so those run
    on them with the output database as their source.
    """
    ctx = JobContext(spark, source_dir, out_root)
    write_days(ctx.store, case_report_rows(ctx.table(CASE_CALLS), first, last), APP_CASE_REPORT, schemas.APP_CASE_REPORT, day_range(first, last))
    stored = ctx.store.read_table(APP_CASE_REPORT, schemas.APP_CASE_REPORT)
    return stored.where(F.col("ds").between(first, last)).select(*[f.name for f in schemas.APP_CASE_REPORT.fields], "ds")


def app_strengths(report: DataFrame, floor: float, min_growth: float) -> DataFrame:
    """Per snapshot and app, the largest share, sellers and growth that the alert rules look at; growth from ``min_growth`` only."""
    level = al.identified(al.with_share(report)).where(F.col("event_date") == al.days_before("ds", 2))
    level = level.groupBy("ds", "appkey").agg(F.max("share").alias("share"), F.max("total_seller_day").alias("sellers"))
    growth = al.growth_alert(report, floor, min_growth).groupBy("ds", "appkey").agg(F.max("raise_ratio").alias("growth"))
    return level.join(growth, ["ds", "appkey"], "full")


def alert_rule_backtest(spark: SparkSession, source_dir: str, first: str = FIRST_DAY, last: str = LAST_DAY, min_shares: Sequence[int] = (10, 15, 20, 25, 30),
                        min_sellers: Sequence[int] = (50, 100, 200), min_growths: Sequence[float] = (0.1, 0.2, 0.3), floor: float = 15,
                        excluded: Sequence[str] = FIRST_PARTY_APPS) -> DataFrame:
    """For all combinations of thresholds: alerts raised, how many were right, and the confirmed cases they caught and missed.

    An alert of snapshot b is right if a case of day b - 2 was found to be the
    app's fault. The rules' inputs are computed once; each then lists the settings under which it fires.
    """
    ctx = JobContext(spark, source_dir)
    report = ctx.table(APP_CASE_REPORT).where(F.col("ds").between(first, last))
    strengths = app_strengths(report, floor, min(min_growths)).where(~F.col("appkey").isin(list(excluded)))
    grid = list(product(min_shares, min_sellers, min_growths))
    settings = F.array(*[F.struct(F.lit(s).alias("min_share"), F.lit(n).alias("min_sellers"), F.lit(float(g)).alias("min_growth")) for s, n, g in grid])

    def fires(rule: Column) -> Column:
        tests = (F.col("share") >= rule["min_share"], F.col("sellers") >= rule["min_sellers"], F.col("growth") >= rule["min_growth"])
        return F.coalesce(tests[0], F.lit(False)) | F.coalesce(tests[1], F.lit(False)) | F.coalesce(tests[2], F.lit(False))

    alerts = strengths.select("ds", "appkey", F.explode(F.filter(settings, fires)).alias("rule"))
    days = ctx.table(CASE_CALLS).where("gmt_create is not null").join(case_order_ids(ctx), "order_id").groupBy("case_id").agg(day_key(F.min("gmt_create")).alias("day"))
    faults = fault_apps(ctx.table(CASE_FINDINGS)).where(~F.col("fault_app").isin(list(excluded)))  # NULL drops out too
    cases = days.where(F.col("day").between(shift_day(first, -2), shift_day(last, -2))).join(faults, "case_id")
    cases = cases.groupBy(al.days_before("day", -2).alias("ds"), F.col("fault_app").alias("appkey")).agg(F.count("*").alias("cases"))
    found = alerts.join(cases, ["ds", "appkey"], "left").groupBy("rule").agg(
        F.count("*").alias("alerts"), F.count("cases").alias("right_alerts"), F.coalesce(F.sum("cases"), F.lit(0)).alias("caught_cases"))
    every = spark.createDataFrame([(s, n, float(g)) for s, n, g in grid], "min_share int, min_sellers int, min_growth double").select(F.struct("*").alias("rule"))
    total = cases.agg(F.coalesce(F.sum("cases"), F.lit(0))).scalar()
    found = every.join(found, "rule", "left").na.fill(0, ["alerts", "right_alerts", "caught_cases"])
    return found.select("rule.*", "alerts", "right_alerts", "caught_cases", (total - F.col("caught_cases")).alias("missed_cases"))
