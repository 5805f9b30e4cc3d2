"""Alert rules over the daily app case report.

The report is a snapshot table: partition ``ds`` holds the seven event days
before it. An app is identified by the exact pair (appkey, title). A snapshot
day ``b`` examines ``base = b − 2`` and ``next = b − 1``:

* the level rule flags an app whose seller count or case share on ``base``
  reaches its threshold;
* the growth rule flags an app whose share is at least a floor on both days
  and grows by at least ``min_growth``, the growth rounded to 2 places first
  (so 19.5% fires a 20% rule).

Every rule is written over *all* snapshots at once, keyed by ``ds``, with
``base``/``next`` derived from each row's own ``ds``. A single day is the same
plan filtered to one ``ds``, so a backfill costs one scan, not one per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewatch.functions.columns import (
    DAY_FORMAT,
    parse_percent,
    rounded_decimal_growth,
)

APP_KEYS = ["appkey", "title"]
REPORT_COLUMNS = [
    "event_date", "appkey", "title", "appkey_total_order_day", "total_order_day", "caseo_ratio",
    "total_seller_day", "earliest_call_time", "avg_call_time", "median_call_time",
]


def days_before(ds: Column | str, n: int) -> Column:
    """The day key ``n`` days before a day-key column."""
    c = F.col(ds) if isinstance(ds, str) else ds
    return F.date_format(F.date_sub(F.to_date(c, DAY_FORMAT), n), DAY_FORMAT)


def with_share(report: DataFrame) -> DataFrame:
    """Add ``share``: the decimal before the first ``%`` of ``caseo_ratio``."""
    return report.withColumn("share", parse_percent("caseo_ratio"))


def identified(df: DataFrame) -> DataFrame:
    """Rows that name both parts of an app's identity."""
    return df.where(F.col("appkey").isNotNull() & F.col("title").isNotNull())


def level_alert(report: DataFrame, min_sellers: int = 100, min_share: float = 20) -> DataFrame:
    """(ds, appkey, title) whose ``base`` row reaches either level threshold.

    A NULL in one test does not veto the other.
    """
    rows = identified(with_share(report)).where(F.col("event_date") == days_before("ds", 2))
    hit = F.coalesce(F.col("total_seller_day") >= F.lit(min_sellers), F.lit(False)) | F.coalesce(
        F.col("share") >= F.lit(min_share).cast("decimal(18,6)"), F.lit(False))
    return rows.where(hit).select("ds", *APP_KEYS).distinct()


def growth_alert(report: DataFrame, floor: float = 15, min_growth: float = 0.2) -> DataFrame:
    """(ds, appkey, title, raise_ratio) for apps growing fast from ``base`` to ``next``.

    Both days must reach ``floor``; an app missing on either day never fires.
    ``raise_ratio`` is the largest rounded growth among the app's row pairs.
    """
    shared = identified(with_share(report)).where(F.col("share") >= F.lit(floor).cast("decimal(18,6)"))
    before = shared.where(F.col("event_date") == days_before("ds", 2)).select(
        "ds", *APP_KEYS, F.col("share").alias("before"))
    after = shared.where(F.col("event_date") == days_before("ds", 1)).select(
        "ds", *APP_KEYS, F.col("share").alias("after"))
    pairs = before.join(after, ["ds", *APP_KEYS], "inner")
    growth = pairs.withColumn("raise_ratio", rounded_decimal_growth("after", "before", 2))
    return (growth.where(F.col("raise_ratio") >= F.lit(min_growth))
            .groupBy("ds", *APP_KEYS).agg(F.max("raise_ratio").alias("raise_ratio")))


def merge_watchlists(level: DataFrame, growth: DataFrame) -> DataFrame:
    """One row per flagged (ds, appkey, title) with the rules that fired."""
    flagged = (level.select("ds", *APP_KEYS, F.lit(True).alias("by_level"), F.lit(False).alias("by_growth"))
               .unionByName(growth.select("ds", *APP_KEYS, F.lit(False).alias("by_level"),
                                          F.lit(True).alias("by_growth"))))
    return flagged.groupBy("ds", *APP_KEYS).agg(F.bool_or("by_level").alias("by_level"),
                                               F.bool_or("by_growth").alias("by_growth"))


def watchlist(report: DataFrame, min_sellers: int = 100, min_share: float = 20,
              floor: float = 15, min_growth: float = 0.2) -> DataFrame:
    """Per snapshot day, every app flagged by the level or the growth rule."""
    return merge_watchlists(level_alert(report, min_sellers, min_share), growth_alert(report, floor, min_growth))


def watchlist_history(report: DataFrame, flagged: DataFrame, excluded: Sequence[str] = ()) -> DataFrame:
    """All snapshot rows of flagged apps, for every event day, minus excluded apps.

    A semi-join: report columns only, repeated rows stay repeated, and a NULL
    appkey or title never matches.
    """
    keep = report.join(flagged.select("ds", *APP_KEYS), ["ds", *APP_KEYS], "left_semi")
    if excluded:
        keep = keep.where(~F.col("appkey").isin(list(excluded)))
    return keep


def alert_order(df: DataFrame, share_as: str = "text") -> DataFrame:
    """Event day, share, then seller count, all descending with NULLs last.

    By default the share is ordered as text (``9%`` before ``25%``), as the
    stored report is; ``share_as="number"`` orders it by its numeric value.
    """
    if share_as == "text":
        share = F.col("caseo_ratio")
    elif share_as == "number":
        share = parse_percent("caseo_ratio")
    else:
        raise ValueError(f"share_as must be 'text' or 'number', got {share_as!r}")
    return df.orderBy(F.col("event_date").desc_nulls_last(), share.desc_nulls_last(),
                      F.col("total_seller_day").desc_nulls_last())


def consecutive_streaks(flags: DataFrame, keys: Sequence[str], day: str = "ds") -> DataFrame:
    """Adds ``streak_days``: how many consecutive calendar days, ending at the
    row's day, the key has a row (gaps-and-islands on day numbers)."""
    n = F.unix_date(F.to_date(F.col(day), DAY_FORMAT))
    w = Window.partitionBy(*keys).orderBy(n)
    island = n - F.row_number().over(w)
    with_island = flags.withColumn("_island", island)
    return (with_island
            .withColumn("streak_days", F.row_number().over(Window.partitionBy(*keys, "_island").orderBy(n)).cast("int"))
            .drop("_island"))
