"""Jobs over per-address order pulls: the daily traffic report and companions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.functions.columns import count_from_text, day_range, shift_day
from casewatch.operators import trends as tr
from casewatch.operators.alerts import consecutive_streaks
from casewatch.operators.ranking import top_k_with_ties
from casewatch.operators.volume import VolumeLimits, with_history
from casewatch.plans import schemas
from casewatch.plans.context import JobContext
from casewatch.plans.quality import write_split
from casewatch.sources.sinks import backfill, write_days
from casewatch.sources.tables import IP_DAILY, IP_SERIES, ORDER_EVENTS

BIZDATE = "20261010"
DATE_START = "20261003"
FIRST_DAY = "20260902"
LAST_DAY = "20261015"
LOOKBACK_DAYS = 7

REPORT_TABLE = "ip_traffic_report"
REPORT_RANGE_TABLE = "ip_traffic_report_backfill"
PAIRS_TABLE = "ip_owner_pairs_daily"
EVENTS_CLEAN_TABLE = "order_events_dedup"
VOLUME_MARGINS_TABLE = "ip_volume_margins"
VOLUME_QUALITY_TABLE = "ip_volume_quality"

REPORT_COLUMNS = [f.name for f in schemas.IP_TRAFFIC_REPORT.fields]
DAILY_COLUMNS = ["src_ip", "city", "order_id_cnt_uv", "owner_id_cnt", "diff_owner_cnt", "max_order_url", "ds"]


def _ctx(spark: SparkSession, source_dir: str, out_root: str | None = None) -> JobContext:
    return JobContext(spark, source_dir, out_root)


def _pulls(ctx: JobContext, days: list[str] | None = None,
           event_filter: Mapping[str, str] = tr.WEB_ORDER_PULLS) -> DataFrame:
    events = ctx.table(ORDER_EVENTS)
    if days is not None:
        events = events.where(F.col("ds").isin(days))
    return tr.web_order_pulls(events, event_filter)


# ---------------------------------------------------------------- the report


def report_rows(ctx: JobContext, days: list[str], lookback: int | None,
                date_start: str | None = None, minimums: Mapping[str, int] = tr.REPORT_MINIMUMS,
                event_filter: Mapping[str, str] = tr.WEB_ORDER_PULLS) -> DataFrame:
    """Traffic report rows for each day in ``days`` (with ``ds``), before sorting.

    The peak window is ``[day − lookback, day)`` or, for a single day,
    ``[date_start, day)``. Each daily summary row joins every series row of
    its address dated that day (an address without one is dropped), then
    gets the day's new-seller count and passes the minimums.
    """
    first, last = days[0], days[-1]
    if date_start is not None:
        assert len(days) == 1
        peaks = tr.trailing_peak(ctx.table(IP_SERIES), first, date_start)
    else:
        peaks = tr.trailing_peak_days(ctx.table(IP_SERIES), first, last, lookback)
    changes = tr.change_vs_baseline(peaks).select(
        "src_ip", F.col("event_date").alias("ds"), "diff_order_cnt_uv", "diff_ratio")
    daily = ctx.table(IP_DAILY).where(F.col("ds").isin(days))
    with_change = daily.join(changes, ["src_ip", "ds"], "inner")
    pair_days = [shift_day(first, -1)] + days
    new = (tr.new_members(tr.daily_pairs(_pulls(ctx, pair_days, event_filter)))
           .withColumnRenamed("dst_addr", "src_ip"))
    joined = with_change.join(new, ["ds", "src_ip"], "left")
    gated = tr.threshold_gate(tr.new_member_ratio(joined), minimums)
    return gated.select(F.col("ds").cast("long").alias("event_date"), *REPORT_COLUMNS[1:], "ds")


def report_order(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("order_id_cnt_uv").desc_nulls_last())


def ip_traffic_report(spark: SparkSession, source_dir: str, bizdate: str = BIZDATE, date_start: str = DATE_START,
                      minimums: Mapping[str, int] = tr.REPORT_MINIMUMS,
                      event_filter: Mapping[str, str] = tr.WEB_ORDER_PULLS,
                      out_root: str | None = None) -> DataFrame:
    """Daily traffic report job: overwrite partition ``ds = bizdate``, return it sorted."""
    ctx = _ctx(spark, source_dir, out_root)
    rows = report_rows(ctx, [bizdate], None, date_start, minimums, event_filter)
    ctx.store.overwrite_partition(rows.drop("ds"), REPORT_TABLE, schemas.IP_TRAFFIC_REPORT, bizdate)
    stored = ctx.store.read_partition(REPORT_TABLE, schemas.IP_TRAFFIC_REPORT, bizdate).select(*REPORT_COLUMNS)
    return report_order(stored)


def ip_traffic_report_range(spark: SparkSession, source_dir: str, first: str = FIRST_DAY, last: str = LAST_DAY,
                            lookback: int = LOOKBACK_DAYS, out_root: str | None = None,
                            chunk_days: int = 16, minimums: Mapping[str, int] = tr.REPORT_MINIMUMS,
                            run_id: str | None = None, event_filter: Mapping[str, str] = tr.WEB_ORDER_PULLS) -> DataFrame:
    """Backfill of the traffic report, one partition per day; ``run_id`` resumes a stopped run.

    Each chunk of days is one plan: one scan of each source over the chunk
    plus its look-back, not one scan per day.
    """
    ctx = _ctx(spark, source_dir, out_root)
    backfill(ctx.store, REPORT_RANGE_TABLE, schemas.IP_TRAFFIC_REPORT, day_range(first, last),
             lambda chunk: report_rows(ctx, chunk, lookback, minimums=minimums, event_filter=event_filter), chunk_days, run_id)
    stored = ctx.store.read_table(REPORT_RANGE_TABLE, schemas.IP_TRAFFIC_REPORT)
    return stored.where(F.col("ds").between(first, last)).select("ds", *REPORT_COLUMNS)


def ip_report_newcomers(spark: SparkSession, source_dir: str, bizdate: str = BIZDATE,
                        lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """Addresses in today's report that were not in yesterday's."""
    ctx = _ctx(spark, source_dir)
    yesterday = shift_day(bizdate, -1)
    rows = report_rows(ctx, [yesterday, bizdate], lookback)
    today = rows.where(F.col("ds") == bizdate)
    before = rows.where(F.col("ds") == yesterday).select("src_ip")
    new = today.join(before, "src_ip", "left_anti")
    return new.groupBy("src_ip").agg(
        F.max("order_id_cnt_uv").alias("order_id_cnt_uv"),
        F.max("new_owner_cnt").alias("new_owner_cnt"),
        F.max(F.struct(F.col("order_id_cnt_uv"), F.col("diff_ratio"))).getField("diff_ratio").alias("diff_ratio"),
    )


# ---------------------------------------------------------------- the report's parts


def ip_trailing_peak(spark: SparkSession, source_dir: str, bizdate: str = BIZDATE,
                     date_start: str = DATE_START) -> DataFrame:
    """Each address's series value today next to its numeric peak over ``[date_start, bizdate)``."""
    peaks = tr.trailing_peak(_ctx(spark, source_dir).table(IP_SERIES), bizdate, date_start)
    return peaks.select("src_ip", "event_date", F.col("v").alias("order_id_cnt_uv"),
                        F.col("peak").alias("max_order_cnt_uv"))


def ip_change_vs_peak(spark: SparkSession, source_dir: str, bizdate: str = BIZDATE,
                      date_start: str = DATE_START) -> DataFrame:
    """Each address's change in pulled orders against its recent peak."""
    peaks = tr.trailing_peak(_ctx(spark, source_dir).table(IP_SERIES), bizdate, date_start)
    return tr.change_vs_baseline(peaks).select("src_ip", "event_date", "diff_order_cnt_uv", "diff_ratio")


def _new_owners(ctx: JobContext, bizdate: str) -> DataFrame:
    pairs = tr.daily_pairs(_pulls(ctx, [shift_day(bizdate, -1), bizdate]))
    return tr.new_members(pairs).where(F.col("ds") == bizdate)


def ip_new_owners(spark: SparkSession, source_dir: str, bizdate: str = BIZDATE) -> DataFrame:
    """Per address, sellers pulled today over the web order channel but not yesterday."""
    return _new_owners(_ctx(spark, source_dir), bizdate).select(F.col("dst_addr").alias("src_ip"), "new_owner_cnt")


def ip_new_owner_ratio(spark: SparkSession, source_dir: str, bizdate: str = BIZDATE) -> DataFrame:
    """For every daily summary row today, new sellers as a share of sellers covered."""
    ctx = _ctx(spark, source_dir)
    new = _new_owners(ctx, bizdate).select(F.col("dst_addr").alias("src_ip"), "new_owner_cnt")
    daily = ctx.table(IP_DAILY).where(F.col("ds") == bizdate)
    return tr.new_member_ratio(daily.join(new, "src_ip", "left")).select(
        "src_ip", "owner_id_cnt", "new_owner_cnt", "new_owner_ratio")


def ip_threshold_gate(spark: SparkSession, source_dir: str, bizdate: str = BIZDATE,
                      minimums: Mapping[str, int] | None = None) -> DataFrame:
    """Today's daily summaries reaching any volume minimum."""
    mins = minimums or {k: v for k, v in tr.REPORT_MINIMUMS.items() if k != "new_owner_cnt"}
    daily = _ctx(spark, source_dir).table(IP_DAILY).where(F.col("ds") == bizdate)
    return tr.threshold_gate(daily, mins).select(*DAILY_COLUMNS)


def ip_new_owner_pairs(spark: SparkSession, source_dir: str, bizdate: str = BIZDATE) -> DataFrame:
    """The (address, seller) pairs new today, with the pair's distinct orders today."""
    ctx = _ctx(spark, source_dir)
    pulls = _pulls(ctx, [shift_day(bizdate, -1), bizdate]).where(
        F.col("dst_addr").isNotNull() & F.col("owner_id").isNotNull())
    today = (pulls.where(F.col("ds") == bizdate).groupBy("dst_addr", "owner_id")
             .agg(F.count_distinct("order_id").alias("orders")))
    before = pulls.where(F.col("ds") == shift_day(bizdate, -1)).select("dst_addr", "owner_id").distinct()
    return today.join(before, ["dst_addr", "owner_id"], "left_anti").select(
        F.col("dst_addr").alias("src_ip"), "owner_id", "orders")


# ---------------------------------------------------------------- quality of the inputs


def ip_series_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily summaries with no series row for the same address and day."""
    ctx = _ctx(spark, source_dir)
    series = ctx.table(IP_SERIES).select("src_ip", F.col("event_date").alias("ds"))
    return ctx.table(IP_DAILY).join(series, ["src_ip", "ds"], "left_anti").select("src_ip", "ds", "order_id_cnt_uv")


def ip_count_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Address-days where the summary's count and the series value disagree."""
    ctx = _ctx(spark, source_dir)
    series = tr.series_values(ctx.table(IP_SERIES)).select("src_ip", F.col("event_date").alias("ds"), "v")
    daily = ctx.table(IP_DAILY).select("src_ip", "ds", "order_id_cnt_uv")
    pairs = daily.join(series, ["src_ip", "ds"], "inner")
    return (pairs.where(F.col("order_id_cnt_uv").isNotNull() & F.col("v").isNotNull()
                        & (F.col("order_id_cnt_uv") != F.col("v")))
            .select("src_ip", "ds", F.col("order_id_cnt_uv").alias("daily_cnt"), F.col("v").alias("series_cnt"))
            .distinct())


def daily_row_problem(daily: DataFrame) -> DataFrame:
    """Add ``reason``: the first problem of a daily summary row, or NULL."""
    o, w, m = F.col("order_id_cnt_uv"), F.col("owner_id_cnt"), F.col("diff_owner_cnt")
    versions = daily.distinct().groupBy("src_ip", "ds").agg(F.count(F.lit(1)).alias("_versions"))
    checked = daily.join(versions, ["src_ip", "ds"], "left")
    reason = (F.when(o.isNull() | w.isNull() | m.isNull(), "null_count")
              .when((o < 0) | (w < 0) | (m < 0), "negative_count")
              .when(w > o, "owners_exceed_orders")
              .when(m > o, "mismatch_exceeds_orders")
              .when(F.col("_versions") > 1, "conflicting_copy"))
    return checked.withColumn("reason", reason).select(*DAILY_COLUMNS, "reason")


def ip_daily_validation(spark: SparkSession, source_dir: str, out_root: str | None = None,
                        write: bool = True) -> DataFrame:
    """Quarantined daily summaries with the first reason; clean and quarantined
    rows go to separate outputs when ``write``."""
    ctx = _ctx(spark, source_dir, out_root)
    checked = daily_row_problem(ctx.table(IP_DAILY))
    if write:
        return write_split(ctx, checked, "ip_daily")
    return checked.where(F.col("reason").isNotNull())


def series_row_problem(series: DataFrame) -> DataFrame:
    """Add ``reason`` for series counts that are missing or not plain digits."""
    c = F.col("order_id_cnt_uv")
    reason = (F.when(c.isNull(), "null")
              .when(c == "", "empty")
              .when(c.rlike(r"^ +[0-9]+ *\z") | c.rlike(r"^ *[0-9]+ +\z"), "padded")
              .when(c.rlike(r"^0[0-9]+\z"), "leading_zero")
              .when(~c.rlike(r"^[0-9]+\z"), "not_numeric"))
    return series.withColumn("reason", reason)


def ip_series_validation(spark: SparkSession, source_dir: str, out_root: str | None = None,
                         write: bool = True) -> DataFrame:
    """Quarantined series rows with the reason their count is not a plain number."""
    ctx = _ctx(spark, source_dir, out_root)
    checked = series_row_problem(ctx.table(IP_SERIES))
    if write:
        return write_split(ctx, checked, "ip_series")
    return checked.where(F.col("reason").isNotNull())


def ip_daily_top_k(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """For each day, the ``k`` addresses pulling the most orders, ties kept."""
    daily = _ctx(spark, source_dir).table(IP_DAILY).where(F.col("order_id_cnt_uv").isNotNull())
    rows = daily.select("ds", "src_ip", "order_id_cnt_uv").distinct()
    return top_k_with_ties(rows, ["ds"], "order_id_cnt_uv", k, "pull_rank")


# ---------------------------------------------------------------- access events


def owner_pairs(pulls: DataFrame) -> DataFrame:
    """Per (ds, address, seller), NULLs being values: distinct events and orders."""
    return (pulls.groupBy("ds", F.col("dst_addr").alias("src_ip"), "owner_id")
            .agg(F.count_distinct("event_id").alias("events"), F.count_distinct("order_id").alias("orders")))


def ip_owner_pairs_daily(spark: SparkSession, source_dir: str, out_root: str | None = None,
                         days: list[str] | None = None) -> DataFrame:
    """Daily distinct (address, seller) pairs of web order pulls, one partition per day.

    Each day's pairs depend only on that day's events, so a daily run passes
    ``days`` (the new load days) and rewrites just those partitions; without
    it every day present in the events is rebuilt.
    """
    ctx = _ctx(spark, source_dir, out_root)
    events = ctx.table(ORDER_EVENTS)
    if days is None:
        days = sorted(r[0] for r in events.select("ds").distinct().collect())
    pairs = owner_pairs(_pulls(ctx, days))
    write_days(ctx.store, pairs, PAIRS_TABLE, schemas.IP_OWNER_PAIRS, days)
    stored = ctx.store.read_table(PAIRS_TABLE, schemas.IP_OWNER_PAIRS)
    return stored.select("ds", "src_ip", "owner_id", "events", "orders")


def _known_pairs(ctx: JobContext) -> DataFrame:
    pulls = _pulls(ctx).where(F.col("dst_addr").isNotNull() & F.col("owner_id").isNotNull())
    return tr.daily_pairs(pulls)


def ip_owner_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per address and day: sellers kept, gained and lost against the day before."""
    ctx = _ctx(spark, source_dir)
    events = ctx.table(ORDER_EVENTS)
    first_day = events.agg(F.min("ds")).first()[0]
    days = events.select("ds").distinct().where(F.col("ds") > F.lit(first_day))
    pairs = _known_pairs(ctx)
    today = pairs.withColumn("_today", F.lit(True))
    before = pairs.select(tr.next_day("ds").alias("ds"), "dst_addr", "owner_id").withColumn("_before", F.lit(True))
    both = today.join(before, ["ds", "dst_addr", "owner_id"], "full_outer").join(days, "ds", "left_semi")
    t, b = F.coalesce(F.col("_today"), F.lit(False)), F.coalesce(F.col("_before"), F.lit(False))
    return both.groupBy("ds", F.col("dst_addr").alias("src_ip")).agg(
        F.count(F.when(t, 1)).alias("owners_today"),
        F.count(F.when(t & ~b, 1)).alias("new_owners"),
        F.count(F.when(b & ~t, 1)).alias("lost_owners"),
        F.count(F.when(t & b, 1)).alias("kept_owners"),
    )


def ip_first_time_owners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per address and day, sellers the address reached for the first time ever."""
    pairs = _known_pairs(_ctx(spark, source_dir))
    first = pairs.groupBy("dst_addr", "owner_id").agg(F.min("ds").alias("ds"))
    return first.groupBy("ds", F.col("dst_addr").alias("src_ip")).agg(
        F.count(F.lit(1)).alias("first_time_owners"))


def seller_ip_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller and day, distinct addresses, events and orders of web order pulls."""
    pulls = _pulls(_ctx(spark, source_dir)).where(F.col("owner_id").isNotNull())
    return pulls.groupBy("ds", "owner_id").agg(
        F.count_distinct("dst_addr").alias("addresses"),
        F.count_distinct("event_id").alias("events"),
        F.count_distinct("order_id").alias("orders"),
    )


def order_event_channel_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily event volume by data kind, address kind, channel and sub-channel."""
    events = _ctx(spark, source_dir).table(ORDER_EVENTS)
    return events.groupBy("ds", "type", "dest_type", "src_channel", "ext_type").agg(
        F.count(F.lit(1)).alias("delivered_rows"),
        F.count_distinct("event_id").alias("events"),
        F.count_distinct("dst_addr").alias("addresses"),
        F.count_distinct("owner_id").alias("owners"),
    )


def ip_owner_reach_approx(spark: SparkSession, source_dir: str, log_buckets: int = 14) -> DataFrame:
    """Approximate distinct sellers per (day, address), within 5 %.

    The sketches list few values exactly and grow to 2^log_buckets buckets
    only for large groups. They are merged map-side, so a crawler address
    costs one sketch per task."""
    events = _ctx(spark, source_dir).table(ORDER_EVENTS).where(F.col("dst_addr").isNotNull())
    return events.groupBy("ds", "dst_addr").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("owner_id", log_buckets)).cast("double").alias("owners_est"))


def order_events_dedup(spark: SparkSession, source_dir: str, out_root: str | None = None,
                       days: list[str] | None = None) -> DataFrame:
    """Clean copy of the access events, each event once, written partitioned by load day.

    Copies of an event are identical rows, load day included, so each load day
    is deduplicated on its own: a daily run passes ``days`` and rewrites only
    those partitions; without it every day present is rebuilt. The shuffle is
    on (day, event ID), which spreads every address, crawlers included.
    """
    ctx = _ctx(spark, source_dir, out_root)
    events = ctx.table(ORDER_EVENTS)
    if days is None:
        days = sorted(r[0] for r in events.select("ds").distinct().collect())
    clean = events.where(F.col("ds").isin(days)).dropDuplicates(["ds", "event_id"])
    write_days(ctx.store, clean, EVENTS_CLEAN_TABLE, schemas.ORDER_EVENTS_CLEAN, days)
    stored = ctx.store.read_table(EVENTS_CLEAN_TABLE, schemas.ORDER_EVENTS_CLEAN)
    return stored.select(*[f.name for f in schemas.ORDER_EVENTS_CLEAN.fields], "ds")


def ip_report_streaks(spark: SparkSession, source_dir: str, first: str = FIRST_DAY, last: str = LAST_DAY,
                      lookback: int = LOOKBACK_DAYS, minimums: Mapping[str, int] = tr.REPORT_MINIMUMS) -> DataFrame:
    """For each address and day it is in the traffic report, how many consecutive
    days it has been in it: persistent crawlers against one-off spikes.

    The report of every day in ``[first, last]`` is one plan (peak window of
    ``lookback`` days before each day); streaks are islands of consecutive
    calendar days per address.
    """
    rows = report_rows(_ctx(spark, source_dir), day_range(first, last), lookback, minimums=minimums)
    present = rows.select("ds", "src_ip").distinct()
    return consecutive_streaks(present, ["src_ip"]).select("ds", "src_ip", "streak_days")


# ---------------------------------------------------------------- learned limits


def ip_volume_limits(spark: SparkSession, source_dir: str, split: str = "20261001", out_root: str | None = None, memory_days: int = 28) -> DataFrame:
    """Learns from the days before ``split`` how far addresses exceed their usual volume and judges each day since.

    An address should exceed its limit on one day in twenty. The limit follows
    from its own last ``memory_days`` days and the learned margins, which are
    stored under ``ds = split`` beside the quality on the days judged
    (``volume_limits_quality``); ``stored_volume_limits`` loads them again.
    """
    ctx = JobContext(spark, source_dir, out_root)
    series = ctx.table(IP_SERIES).withColumn("orders", count_from_text("order_id_cnt_uv")).where(F.col("orders").isNotNull())
    volumes = series.groupBy("src_ip", "event_date").agg(F.max("orders").alias("orders"))
    learned = VolumeLimits.fit(with_history(volumes.where(F.col("event_date") < split), memory_days))
    ctx.store.overwrite_partition(learned.margins, VOLUME_MARGINS_TABLE, schemas.VOLUME_MARGINS, split)
    recent = with_history(volumes.where(F.col("event_date") >= shift_day(split, -memory_days)), memory_days)
    judged = stored_volume_limits(ctx, split).judge(recent.where(F.col("event_date") >= split))
    ctx.store.overwrite_partition(VolumeLimits.quality(judged), VOLUME_QUALITY_TABLE, schemas.VOLUME_QUALITY, split)
    return judged.select("src_ip", "event_date", "orders", "upper_limit", "is_surge")


def stored_volume_limits(ctx: JobContext, split: str) -> VolumeLimits:
    """The margins learned from the days before ``split``, as stored."""
    return VolumeLimits(ctx.store.read_partition(VOLUME_MARGINS_TABLE, schemas.VOLUME_MARGINS, split).drop("ds"))


def volume_limits_quality(spark: SparkSession, source_dir: str, split: str = "20261001", out_root: str | None = None) -> DataFrame:
    """The stored quality of learned limits: part of surges and mean loss, against one and a half times the recent peak."""
    return JobContext(spark, source_dir, out_root).store.read_partition(VOLUME_QUALITY_TABLE, schemas.VOLUME_QUALITY, split)
