"""Jobs over all investigated cases: which apps leak orders, and how the attribution fares against findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewatch.functions.columns import day_key, double_to_units, rounded_units, units_to_double
from casewatch.operators import attribution as attr
from casewatch.operators.alerts import days_before
from casewatch.operators.culpability import leak_shares
from casewatch.operators.fault_choice import FaultChoice
from casewatch.plans import schemas
from casewatch.plans.context import JobContext
from casewatch.sources.tables import CASE_CALLS, CASE_FINDINGS, CASE_ORDERS

SPLIT_DS = "20261001"
FAULT_WEIGHTS_TABLE = "case_fault_weights"
FAULT_RECORDS_TABLE = "case_fault_records"
FAULT_QUALITY_TABLE = "case_fault_quality"


def app_culpability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each app's share of all order leaks, which tells leaking apps from popular ones that called the same orders."""
    calls = JobContext(spark, source_dir).table(CASE_CALLS)
    return leak_shares(calls.where(F.col("appkey").isNotNull() & F.col("order_id").isNotNull()).select("order_id", "appkey").distinct())


# ---------------------------------------------------------------- attribution per case


def case_order_ids(ctx: JobContext) -> DataFrame:
    """Distinct (case_id, order_id) of all investigated cases."""
    return ctx.table(CASE_ORDERS).where(F.col("order_id").isNotNull()).select("case_id", "order_id").distinct()


def fault_apps(findings: DataFrame) -> DataFrame:
    """(case_id, fault_app): what the latest finding of each case says, the greatest app if several; NULL if no app was at fault."""
    return findings.groupBy("case_id").agg(F.max(F.struct("ds", "appkey")).alias("latest")).select("case_id", F.col("latest.appkey").alias("fault_app"))


def prior_before(calls: DataFrame, days: DataFrame) -> DataFrame:
    """Each app's share of a seller's case orders loaded before given ``days`` (seller_id, event_date).

    Orders are counted once, on the first day an app's call of them was loaded,
    so the history is read once however many days are asked for. An app whose
    calls name no order has a share of 0.
    """
    first = calls.where(F.col("seller_id").isNotNull()).groupBy("seller_id", "appkey", "order_id").agg(F.min("ds").alias("ds"))
    counts = first.groupBy("seller_id", "appkey", "ds").agg(F.count("order_id").alias("n"))
    known = days.join(counts, "seller_id").where(F.col("ds") <= days_before("event_date", 1))
    known = known.groupBy("seller_id", "event_date", "appkey").agg(F.sum("n").alias("n"))
    total = F.sum("n").over(Window.partitionBy("seller_id", "event_date"))
    return known.select("seller_id", "event_date", "appkey", rounded_units("n", total, attr.SHARE_SCALE).alias("prior_units"))


def case_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per case and seller, the posterior that each app that called the case's orders is behind it.

    The seller-and-day attribution applied to whole cases: the likelihood comes
    from the case's own orders, the prior from what was loaded before its first day.
    """
    ctx = JobContext(spark, source_dir)
    calls = ctx.table(CASE_CALLS)
    own = calls.where(F.col("seller_id").isNotNull() & F.col("gmt_create").isNotNull()).join(case_order_ids(ctx), "order_id")
    per_app = own.groupBy("case_id", "seller_id", "appkey").agg(F.count_distinct("order_id").alias("order_cnt"), F.min("gmt_create").alias("first"))
    group = Window.partitionBy("case_id", "seller_id")
    rows = per_app.withColumn("event_date", day_key(F.min("first").over(group))).withColumn(
        "base_units", rounded_units("order_cnt", F.sum("order_cnt").over(group), attr.SHARE_SCALE))
    prior = prior_before(calls, rows.select("seller_id", "event_date").distinct())
    rows = rows.join(prior, ["seller_id", "event_date", "appkey"], "left")
    unseen = F.lit(10 ** attr.SHARE_SCALE).cast("long")
    rows = rows.withColumn("prior_units", F.coalesce("prior_units", unseen)).withColumn(
        "score", rounded_units(F.col("base_units") * F.col("prior_units"), F.lit(10 ** (2 * attr.SHARE_SCALE)), attr.SCORE_SCALE))
    rows = rows.withColumn("units", rounded_units("score", F.sum("score").over(group), attr.SCORE_SCALE))
    rank = F.when(F.col("units").isNotNull(), F.rank().over(group.orderBy(F.col("units").desc_nulls_last())))
    return rows.select("case_id", "seller_id", "event_date", "appkey", "order_cnt",
                       units_to_double("base_units", attr.SHARE_SCALE).alias("app_base_prob"), units_to_double("prior_units", attr.SHARE_SCALE).alias("app_prior_prob"),
                       units_to_double("units", attr.SCORE_SCALE).alias("app_poster_prob"), rank.cast("int").alias("suspect_rank"))


def attribution_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often suspected apps were found at fault, by tenths of their posterior: a sound posterior is confirmed as often as it says."""
    found = fault_apps(JobContext(spark, source_dir).table(CASE_FINDINGS))
    rows = case_attribution(spark, source_dir).where(F.col("app_poster_prob").isNotNull()).join(found, "case_id")
    confirmed, top = F.coalesce(F.col("appkey") == F.col("fault_app"), F.lit(False)), F.col("suspect_rank") == 1
    units = double_to_units("app_poster_prob", attr.SCORE_SCALE)
    count = lambda condition: F.count(F.when(condition, 1))
    bands = rows.withColumn("units", units).groupBy(F.floor(F.col("units") / 100).cast("int").alias("band")).agg(
        F.count("*").alias("suspects"), count(confirmed).alias("confirmed"), F.sum("units").alias("units"), count(top).alias("top_suspects"), count(top & confirmed).alias("top_confirmed"))
    return bands.select("band", "suspects", "confirmed", (F.col("confirmed") / F.col("suspects")).alias("confirmed_rate"),
                        (F.col("units") / (F.col("suspects") * 10 ** attr.SCORE_SCALE)).alias("mean_prob"), "top_suspects", "top_confirmed")


def fault_app_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers whose orders an app at fault called while it leaked, in no case yet, so that they can be warned.

    An app's leak period runs from the first to the last day of the case orders that prove its fault.
    """
    ctx = JobContext(spark, source_dir)
    calls, orders = ctx.table(CASE_CALLS), case_order_ids(ctx)
    faults = fault_apps(ctx.table(CASE_FINDINGS)).where(F.col("fault_app").isNotNull()).withColumnRenamed("fault_app", "appkey")
    guilty = orders.join(faults, "case_id").select("order_id", "appkey").distinct()
    proven = calls.join(guilty, ["order_id", "appkey"], "left_semi")
    day = F.to_date("gmt_create")
    periods = proven.groupBy("appkey").agg(F.min(day).alias("start"), F.max(day).alias("end"))
    known = proven.where(F.col("seller_id").isNotNull()).select("appkey", "seller_id").distinct().withColumn("known", F.lit(True))
    exposed = calls.where(F.col("seller_id").isNotNull() & F.col("order_id").isNotNull()).join(periods, "appkey").where(day.between(F.col("start"), F.col("end")))
    exposed = exposed.join(orders.select("order_id"), "order_id", "left_anti").groupBy("appkey", "seller_id", "order_id").agg(F.min("gmt_create").alias("first"), F.max("gmt_create").alias("last"))
    found = exposed.groupBy("appkey", "seller_id").agg(F.count("*").alias("exposed_orders"), F.min("first").alias("first_created"), F.max("last").alias("last_created"))
    return found.join(known, ["appkey", "seller_id"], "left").select(
        "appkey", "seller_id", "exposed_orders", "first_created", "last_created", F.coalesce("known", F.lit(False)).alias("known_seller"))


# ---------------------------------------------------------------- learned from findings


def case_app_shares(ctx: JobContext) -> DataFrame:
    """(case_id, appkey, order_share): each app's part of the calls on a case's orders, an order counting once per app."""
    calls = ctx.table(CASE_CALLS).where(F.col("appkey").isNotNull() & F.col("order_id").isNotNull()).select("order_id", "appkey").distinct()
    counts = case_order_ids(ctx).join(calls, "order_id").groupBy("case_id", "appkey").agg(F.count("*").alias("n"))
    return counts.select("case_id", "appkey", (F.col("n") / F.sum("n").over(Window.partitionBy("case_id"))).alias("order_share"))


def case_fault_model(spark: SparkSession, source_dir: str, split_ds: str = SPLIT_DS, out_root: str | None = None) -> DataFrame:
    """Learns from the findings up to ``split_ds`` which app is at fault and ranks the apps of all cases still open then.

    The model is stored under ``ds = split_ds``: its weights, each app's record
    and, from findings made since, how it fares against the plain order share.
    ``stored_fault_choice`` loads it again.
    """
    ctx = JobContext(spark, source_dir, out_root)
    findings, shares = ctx.table(CASE_FINDINGS), case_app_shares(ctx)
    closed = fault_apps(findings.where(F.col("ds") <= split_ds))
    model = FaultChoice.fit(shares.join(closed, "case_id"))
    ctx.store.overwrite_partition(model.weights_row(spark), FAULT_WEIGHTS_TABLE, schemas.FAULT_WEIGHTS, split_ds)
    ctx.store.overwrite_partition(model.records, FAULT_RECORDS_TABLE, schemas.FAULT_RECORDS, split_ds)
    ranked = stored_fault_choice(ctx, split_ds).rank(shares.join(closed, "case_id", "left_anti"))
    ctx.store.overwrite_partition(FaultChoice.quality(ranked.join(fault_apps(findings), "case_id")), FAULT_QUALITY_TABLE, schemas.FAULT_QUALITY, split_ds)
    return ranked


def stored_fault_choice(ctx: JobContext, split_ds: str) -> FaultChoice:
    """The model learned from the findings up to ``split_ds``, as stored."""
    weights = ctx.store.read_partition(FAULT_WEIGHTS_TABLE, schemas.FAULT_WEIGHTS, split_ds).first()
    return FaultChoice((weights.share_weight, weights.record_weight), ctx.store.read_partition(FAULT_RECORDS_TABLE, schemas.FAULT_RECORDS, split_ds).drop("ds"))


def fault_model_quality(spark: SparkSession, source_dir: str, split_ds: str = SPLIT_DS, out_root: str | None = None) -> DataFrame:
    """The stored quality of a learned model: mean surprise at the app found at fault, against that of the order share."""
    return JobContext(spark, source_dir, out_root).store.read_partition(FAULT_QUALITY_TABLE, schemas.FAULT_QUALITY, split_ds)
