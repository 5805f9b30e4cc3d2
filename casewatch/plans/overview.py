"""Jobs over all reports: redo them for a range of days, and sum them up for each endangered seller."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.functions.columns import day_range, shift_day
from casewatch.operators.trends import REPORT_MINIMUMS, WEB_ORDER_PULLS, web_order_pulls
from casewatch.plans import schemas
from casewatch.plans.alerts import ALERT_RANGE_TABLE, FIRST_PARTY_APPS, app_alert_report_range, flagged_app_sellers
from casewatch.plans.attribution import CASE_LAG, HISTORY_LAG, POSTERIOR_TABLE, PRIOR_TABLE, case_app_bayes_model_range, seller_top_suspect_app
from casewatch.plans.context import JobContext
from casewatch.plans.devices import PRODUCT, device_cities
from casewatch.plans.traffic import LOOKBACK_DAYS, REPORT_RANGE_TABLE, ip_traffic_report_range, report_rows
from casewatch.sources.sinks import backfill, df_of_days
from casewatch.sources.tables import CATALOG, DEVICE_LOCATIONS, ORDER_EVENTS, catalog_of

FIRST_DAY = "20260910"
LAST_DAY = "20261015"
BIZDATE = "20261010"
DEVICE_TABLE = "device_city_extract"

#: Each report with its table, schema and what its rows are about.
REPORTS = {
    "app_alert_report": (ALERT_RANGE_TABLE, schemas.APP_ALERTS, "appkey"),
    "ip_traffic_report": (REPORT_RANGE_TABLE, schemas.IP_TRAFFIC_REPORT, "src_ip"),
    "seller_app_prior": (PRIOR_TABLE, schemas.SELLER_APP_PRIOR, "seller_id"),
    "seller_app_posterior": (POSTERIOR_TABLE, schemas.SELLER_APP_POSTERIOR, "seller_id"),
    "device_city_extract": (DEVICE_TABLE, schemas.DEVICE_CITIES, "cuid"),
}


def risk_reports_rerun(spark: SparkSession, source_dir: str, first: str = FIRST_DAY, last: str = LAST_DAY, out_root: str | None = None, run_id: str | None = None,
                       excluded: Sequence[str] = FIRST_PARTY_APPS, min_sellers: int = 100, min_share: float = 20, floor: float = 15, min_growth: float = 0.2,
                       lookback: int = LOOKBACK_DAYS, minimums: Mapping[str, int] = REPORT_MINIMUMS, event_filter: Mapping[str, str] = WEB_ORDER_PULLS,
                       product: str = PRODUCT) -> DataFrame:
    """Redoes all five daily reports for a range of days and accounts for every stored partition.

    Sources are read by name from a catalog database (``catalog:monitoring``);
    a folder is given such names first. Every day is computed anew with the
    present data and settings, and days outside the range stay as they are. A
    call with the ``run_id`` of a run that stopped goes on where it ended.
    Returns rows and subjects per report and day, 0 for an empty report.
    """
    source = source_dir
    if not source.startswith(CATALOG):
        source = catalog_of(spark, source_dir, "casewatch_sources_" + hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12])
    ctx = JobContext(spark, source, out_root)
    same = {"first": first, "last": last, "out_root": out_root, "run_id": run_id}
    app_alert_report_range(spark, source, excluded=excluded, min_sellers=min_sellers, min_share=min_share, floor=floor, min_growth=min_growth, **same)
    ip_traffic_report_range(spark, source, lookback=lookback, minimums=minimums, event_filter=event_filter, **same)
    case_app_bayes_model_range(spark, source, **same)
    cities = device_cities(ctx.table(DEVICE_LOCATIONS), product).withColumnRenamed("event_day", "ds")
    backfill(ctx.store, DEVICE_TABLE, schemas.DEVICE_CITIES, day_range(first, last), lambda days: cities.where(F.col("ds").isin(days)), chunk_days=31, run_id=run_id)

    counts = None
    for report, (table, schema, subject) in REPORTS.items():
        rows = ctx.store.read_table(table, schema).where(F.col("ds").between(first, last))
        subjects = rows.groupBy("ds", subject).agg(F.count("*").alias("n")).groupBy("ds").agg(F.sum("n").alias("row_count"), F.count(subject).alias("subjects"))
        subjects = df_of_days(spark, day_range(first, last)).join(subjects, "ds", "left").select(
            F.lit(report).alias("report"), "ds", F.coalesce("row_count", F.lit(0)).alias("row_count"), F.coalesce("subjects", F.lit(0)).alias("subjects"))
        counts = subjects if counts is None else counts.unionByName(subjects)
    return counts


def seller_risk_digest(spark: SparkSession, source_dir: str, bizdate: str = BIZDATE) -> DataFrame:
    """One row per endangered seller: suspected apps, alerted apps that called its orders, and reported addresses that pulled them."""
    ctx = JobContext(spark, source_dir)
    suspects = seller_top_suspect_app(spark, source_dir, base_date=shift_day(bizdate, -HISTORY_LAG), case_date=shift_day(bizdate, -CASE_LAG))
    alerted = flagged_app_sellers(spark, source_dir, bizdate)
    reported = report_rows(ctx, [bizdate], None, date_start=shift_day(bizdate, -LOOKBACK_DAYS)).select(F.col("src_ip").alias("dst_addr")).distinct()
    pulls = web_order_pulls(ctx.table(ORDER_EVENTS).where(F.col("ds") == bizdate)).where(F.col("owner_id").isNotNull())
    pulls = pulls.join(reported, "dst_addr", "left_semi").select(F.col("owner_id").alias("seller_id"), "dst_addr", "order_id")
    # Distinct pairs first: a seller can have very many pulls, but few reported addresses.
    ips = pulls.select("seller_id", "dst_addr").distinct().groupBy("seller_id").agg(F.collect_list("dst_addr").alias("ips"))
    orders = pulls.select("seller_id", "order_id").distinct().groupBy("seller_id").agg(F.count("order_id").alias("pulled_orders"))

    rows = (suspects.groupBy("seller_id").agg(F.collect_set("appkey").alias("suspects"), F.max("app_poster_prob").alias("top_poster_prob"))
            .join(alerted.groupBy("seller_id").agg(F.collect_set("appkey").alias("alerted")), "seller_id", "full").join(ips.join(orders, "seller_id"), "seller_id", "full"))
    listed = lambda c: F.array_sort(F.coalesce(c, F.array().cast("array<string>")))
    return rows.select("seller_id", listed("suspects").alias("suspect_apps"), "top_poster_prob", listed("alerted").alias("alerted_apps"),
                       listed("ips").alias("report_ips"), F.coalesce("pulled_orders", F.lit(0)).alias("pulled_orders"))
