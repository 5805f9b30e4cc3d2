"""Jobs over the app case report: the daily alert report and its companions."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.functions.columns import (
    day_range,
    day_start,
    parse_percent,
    rounded_units,
    shift_day,
)
from casewatch.operators import alerts as al
from casewatch.operators.ranking import top_k_with_ties
from casewatch.plans import schemas
from casewatch.plans.context import JobContext
from casewatch.plans.quality import write_split
from casewatch.sources.sinks import backfill
from casewatch.sources.tables import APP_CASE_REPORT, CASE_CALLS, scan_partition

BIZDATE = "20261010"
FIRST_DAY = "20260908"
LAST_DAY = "20261015"
# The platform's own first-party app, left out of the alert report.
FIRST_PARTY_APPS = ("21000000",)

ALERT_TABLE = "app_alerts"
ALERT_RANGE_TABLE = "app_alerts_backfill"


def _report(spark: SparkSession, source_dir: str) -> DataFrame:
    return JobContext(spark, source_dir).table(APP_CASE_REPORT)


def _snapshots(report: DataFrame, days: Sequence[str]) -> DataFrame:
    """Snapshot partitions of the given days (a partition filter on ``ds``)."""
    if len(days) == 1:
        return scan_partition(report, days[0])
    return report.where(F.col("ds").isin(list(days)))


def app_level_flags(spark: SparkSession, source_dir: str, bizdate: str = BIZDATE,
                    min_sellers: int = 100, min_share: float = 20) -> DataFrame:
    """Apps whose share or seller count reached its level threshold on bizdate − 2."""
    report = _snapshots(_report(spark, source_dir), [bizdate])
    return al.level_alert(report, min_sellers, min_share).select(*al.APP_KEYS)


def app_growth_flags(spark: SparkSession, source_dir: str, bizdate: str = BIZDATE,
                     floor: float = 15, min_growth: float = 0.2) -> DataFrame:
    """Apps at or above ``floor`` on bizdate − 2 and − 1 whose rounded growth reaches ``min_growth``."""
    report = _snapshots(_report(spark, source_dir), [bizdate])
    return al.growth_alert(report, floor, min_growth).select(*al.APP_KEYS, "raise_ratio")


def app_watchlist(spark: SparkSession, source_dir: str, bizdate: str = BIZDATE) -> DataFrame:
    """The day's merged watchlist with the rules that fired."""
    report = _snapshots(_report(spark, source_dir), [bizdate])
    return al.watchlist(report).select(*al.APP_KEYS, "by_level", "by_growth")


def alert_rows(report: DataFrame, days: Sequence[str], excluded: Sequence[str] = FIRST_PARTY_APPS,
               **thresholds) -> DataFrame:
    """Report rows of flagged apps for each snapshot day in ``days`` (with ``ds``)."""
    snaps = _snapshots(report, days)
    return al.watchlist_history(snaps, al.watchlist(snaps, **thresholds), excluded)


def app_alert_report(spark: SparkSession, source_dir: str, bizdate: str = BIZDATE,
                     excluded: Sequence[str] = FIRST_PARTY_APPS, out_root: str | None = None,
                     share_order: str = "text", min_sellers: int = 100, min_share: float = 20,
                     floor: float = 15, min_growth: float = 0.2) -> DataFrame:
    """Daily alert report job: overwrite partition ``ds = bizdate`` and return it in report order
    (the share as text by default, or ``share_order="number"``)."""
    ctx = JobContext(spark, source_dir, out_root)
    rows = alert_rows(ctx.table(APP_CASE_REPORT), [bizdate], excluded,
                      min_sellers=min_sellers, min_share=min_share, floor=floor, min_growth=min_growth)
    ctx.store.overwrite_partition(rows.select(*al.REPORT_COLUMNS), ALERT_TABLE, schemas.APP_ALERTS, bizdate)
    stored = ctx.store.read_partition(ALERT_TABLE, schemas.APP_ALERTS, bizdate).select(*al.REPORT_COLUMNS)
    return al.alert_order(stored, share_order)


def app_alert_report_range(spark: SparkSession, source_dir: str, first: str = FIRST_DAY, last: str = LAST_DAY,
                           excluded: Sequence[str] = FIRST_PARTY_APPS, out_root: str | None = None,
                           chunk_days: int = 16, run_id: str | None = None, min_sellers: int = 100,
                           min_share: float = 20, floor: float = 15, min_growth: float = 0.2) -> DataFrame:
    """Backfill of the alert report, one partition per snapshot day; ``run_id`` resumes a stopped run."""
    rules = {"min_sellers": min_sellers, "min_share": min_share, "floor": floor, "min_growth": min_growth}
    ctx = JobContext(spark, source_dir, out_root)
    report = ctx.table(APP_CASE_REPORT)
    days = day_range(first, last)
    backfill(ctx.store, ALERT_RANGE_TABLE, schemas.APP_ALERTS, days,
             lambda chunk: alert_rows(report, chunk, excluded, **rules), chunk_days, run_id)
    stored = ctx.store.read_table(ALERT_RANGE_TABLE, schemas.APP_ALERTS)
    return stored.where(F.col("ds").between(first, last)).select("ds", *al.REPORT_COLUMNS)


def app_alert_streaks(spark: SparkSession, source_dir: str, first: str = FIRST_DAY,
                      last: str = LAST_DAY) -> DataFrame:
    """For each app and day on the watchlist, its run of consecutive watchlist days."""
    report = _snapshots(_report(spark, source_dir), day_range(first, last))
    flags = al.watchlist(report).select("ds", *al.APP_KEYS)
    return al.consecutive_streaks(flags, al.APP_KEYS).select("ds", *al.APP_KEYS, "streak_days")


def app_watchlist_newcomers(spark: SparkSession, source_dir: str, bizdate: str = BIZDATE,
                            excluded: Sequence[str] = FIRST_PARTY_APPS) -> DataFrame:
    """Apps on today's watchlist that were not on yesterday's."""
    yesterday = shift_day(bizdate, -1)
    flags = al.watchlist(_snapshots(_report(spark, source_dir), [bizdate, yesterday]))
    today = flags.where(F.col("ds") == bizdate)
    before = flags.where(F.col("ds") == yesterday).select(*al.APP_KEYS)
    new = today.join(before, al.APP_KEYS, "left_anti")
    if excluded:
        new = new.where(~F.col("appkey").isin(list(excluded)))
    return new.select(*al.APP_KEYS, "by_level", "by_growth")


def app_watchlist_dropouts(spark: SparkSession, source_dir: str, bizdate: str = BIZDATE,
                           excluded: Sequence[str] = FIRST_PARTY_APPS) -> DataFrame:
    """Apps on yesterday's watchlist that are not on today's, with yesterday's
    rules, so their investigations can be closed or kept open on purpose."""
    yesterday = shift_day(bizdate, -1)
    flags = al.watchlist(_snapshots(_report(spark, source_dir), [bizdate, yesterday]))
    today = flags.where(F.col("ds") == bizdate).select(*al.APP_KEYS)
    before = flags.where(F.col("ds") == yesterday)
    gone = before.join(today, al.APP_KEYS, "left_anti")
    if excluded:
        gone = gone.where(~F.col("appkey").isin(list(excluded)))
    return gone.select(*al.APP_KEYS, "by_level", "by_growth")


def flagged_app_sellers(spark: SparkSession, source_dir: str, bizdate: str = BIZDATE,
                        excluded: Sequence[str] = FIRST_PARTY_APPS) -> DataFrame:
    """Sellers whose case orders the day's watched apps called on the examined days."""
    ctx = JobContext(spark, source_dir)
    flags = al.watchlist(_snapshots(ctx.table(APP_CASE_REPORT), [bizdate])).select(*al.APP_KEYS)
    if excluded:
        flags = flags.where(~F.col("appkey").isin(list(excluded)))
    base, after = shift_day(bizdate, -2), shift_day(bizdate, -1)
    calls = ctx.table(CASE_CALLS).where(
        F.col("seller_id").isNotNull()
        & (F.col("gmt_create") >= day_start(base)) & (F.col("gmt_create") < day_start(bizdate)))
    hits = calls.join(flags, al.APP_KEYS, "left_semi")
    return hits.groupBy(*al.APP_KEYS, "seller_id").agg(
        F.max("seller_nick").alias("seller_nick"), F.count_distinct("order_id").alias("case_orders"),
    ).select(*al.APP_KEYS, "seller_id", "seller_nick", "case_orders")


def app_case_report_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each (event day, app), the distinct rows of the latest snapshot holding it."""
    report = _report(spark, source_dir)
    keys = ["event_date", *al.APP_KEYS]
    # One row per key with its latest snapshot, then a NULL-safe semi-join:
    # no task ever holds a whole key's history, however hot the key.
    latest = report.groupBy(*keys).agg(F.max("ds").alias("_ds"))
    cond = report["ds"] == latest["_ds"]
    for k in keys:
        cond = cond & report[k].eqNullSafe(latest[k])
    return report.join(latest, cond, "left_semi").distinct().select(*al.REPORT_COLUMNS, "ds")


RATIO_TEXT = r"^[0-9]+(\.[0-9]+)?%\z"


def report_row_problem(report: DataFrame) -> DataFrame:
    """Add ``reason``: the first problem of a report row, or NULL when it is clean."""
    a, t = F.col("appkey_total_order_day"), F.col("total_order_day")
    stated = parse_percent("caseo_ratio")
    expected_units = rounded_units(a * F.lit(100), t, 2)
    reason = (F.when(F.col("appkey").isNull() | F.col("title").isNull(), "null_key")
              .when(~F.coalesce(F.col("caseo_ratio").rlike(RATIO_TEXT), F.lit(False)), "bad_ratio")
              .when(a.isNull() | t.isNull() | (t <= 0) | (a > t), "bad_counts")
              .when(stated.isNull() | (stated != expected_units.cast("decimal(18,0)") * F.lit(Decimal("0.01"))), "ratio_mismatch"))
    return report.withColumn("reason", reason)


def app_case_report_validation(spark: SparkSession, source_dir: str, out_root: str | None = None,
                               write: bool = True) -> DataFrame:
    """Quarantined report rows with the first reason that applies.

    With ``write``, clean and quarantined rows also go to separate tables
    (below ``app_case_report_checked``).
    """
    ctx = JobContext(spark, source_dir, out_root)
    checked = report_row_problem(ctx.table(APP_CASE_REPORT))
    quarantined = checked.where(F.col("reason").isNotNull()).select(*al.REPORT_COLUMNS, "ds", "reason")
    if write:
        return write_split(ctx, checked, "app_case_report")
    return quarantined


def app_top_share_daily(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Per snapshot and event day, the apps with the ``k`` largest shares, ties kept."""
    report = al.with_share(_report(spark, source_dir)).where(F.col("share").isNotNull())
    rows = report.select("ds", "event_date", *al.APP_KEYS, "share").distinct()
    ranked = top_k_with_ties(rows, ["ds", "event_date"], "share", k, "share_rank")
    return ranked.select(
        "ds", "event_date", *al.APP_KEYS, F.col("share").cast("double").alias("share"), "share_rank")


def app_report_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event days whose case-order count changed from one snapshot to the next day's."""
    report = _report(spark, source_dir).where(F.col("appkey").isNotNull() & F.col("title").isNotNull())
    keys = ["ds", "event_date", *al.APP_KEYS]
    counts = report.groupBy(*keys).agg(F.max("appkey_total_order_day").alias("cnt")).where(F.col("cnt").isNotNull())
    prev = counts.select(F.date_format(F.date_add(F.to_date("ds", "yyyyMMdd"), 1), "yyyyMMdd").alias("ds"),
                         "event_date", *al.APP_KEYS, F.col("cnt").alias("prev_cnt"))
    joined = counts.join(prev, keys, "inner").where(F.col("cnt") != F.col("prev_cnt"))
    return joined.select(*keys, "prev_cnt", F.col("cnt").alias("new_cnt"))
