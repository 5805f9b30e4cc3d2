"""Traffic trend operators for per-address daily order pulls.

All of them are keyed by a day column, so the same plan serves one day or a
whole backfill range: the "previous day" of a row is derived from its own day
and joined on equal keys, never with a row-count frame (a missing day would
shift one).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewatch.functions.columns import (
    DAY_FORMAT,
    INFINITE_CHANGE,
    MISSING_OWNER_INFO,
    count_from_text,
    percent_text,
)
from casewatch.sources.tables import filter_equalities

# Access events that count as web order pulls in the traffic report.
WEB_ORDER_PULLS = {"type": "order_id", "dest_type": "IP", "src_channel": "PORTAL_WEB", "ext_type": "PORTAL_WEB_URL"}

# Minimums of the traffic report: any one reached keeps the address.
REPORT_MINIMUMS = {"order_id_cnt_uv": 5000, "owner_id_cnt": 800, "diff_owner_cnt": 100, "new_owner_cnt": 50}


def next_day(day: Column | str, n: int = 1) -> Column:
    c = F.col(day) if isinstance(day, str) else day
    return F.date_format(F.date_add(F.to_date(c, DAY_FORMAT), n), DAY_FORMAT)


def web_order_pulls(events: DataFrame, event_filter: Mapping[str, str] = WEB_ORDER_PULLS) -> DataFrame:
    """Events matching the filter by exact text (``portal_web`` is another channel)."""
    return filter_equalities(events, dict(event_filter))


def series_values(series: DataFrame) -> DataFrame:
    """Add ``v``: the series count as a number (trimmed digits), else NULL."""
    return series.withColumn("v", count_from_text("order_id_cnt_uv"))


def trailing_peak(series: DataFrame, day: str, start: str) -> DataFrame:
    """Today's series rows with the address's numeric peak over ``[start, day)``.

    Columns: src_ip, event_date, v, peak (0 without history). Today's value
    never counts in its own peak, and ``'900'`` never beats ``'4000'``.
    """
    s = series_values(series)
    today = s.where(F.col("event_date") == F.lit(day)).select("src_ip", "event_date", "v")
    history = (s.where((F.col("event_date") >= F.lit(start)) & (F.col("event_date") < F.lit(day)))
               .groupBy("src_ip").agg(F.max("v").alias("peak")))
    return today.join(history, "src_ip", "left").withColumn("peak", F.coalesce(F.col("peak"), F.lit(0).cast("long")))


def trailing_peak_days(series: DataFrame, first: str, last: str, lookback: int) -> DataFrame:
    """``trailing_peak`` for every day in ``[first, last]`` with ``start = day − lookback``.

    One window per address over calendar day numbers (``rangeBetween``), so
    the whole range costs one shuffle on the address.
    """
    n = F.unix_date(F.to_date("event_date", DAY_FORMAT))
    s = (series_values(series)
         .where((F.col("event_date") >= F.date_format(F.date_sub(F.to_date(F.lit(first), DAY_FORMAT), lookback), DAY_FORMAT))
                & (F.col("event_date") <= F.lit(last)))
         .withColumn("_n", n))
    w = Window.partitionBy("src_ip").orderBy("_n").rangeBetween(-lookback, -1)
    peaks = s.withColumn("peak", F.coalesce(F.max("v").over(w), F.lit(0).cast("long")))
    return peaks.where(F.col("event_date") >= F.lit(first)).select("src_ip", "event_date", "v", "peak")


def change_vs_baseline(df: DataFrame, value: str = "v", baseline: str = "peak") -> DataFrame:
    """Add the signed difference and whole-percent change against the baseline.

    ``'+∞'`` when the baseline is 0, even if the value is 0 or NULL.
    """
    v, b = F.col(value), F.col(baseline)
    return (df.withColumn("diff_order_cnt_uv", v - b)
            .withColumn("diff_ratio", F.when(b == 0, F.lit(INFINITE_CHANGE)).otherwise(percent_text(v - b, b))))


def daily_pairs(pulls: DataFrame, key: str = "dst_addr", member: str = "owner_id") -> DataFrame:
    """Distinct (ds, key, member) rows, NULLs being values."""
    return pulls.select("ds", key, member).distinct()


def new_members(pairs: DataFrame, key: str = "dst_addr", member: str = "owner_id") -> DataFrame:
    """Per (ds, key): distinct non-NULL members whose pair is absent the day before.

    Each pair is put down for its day and, as known, for the day after, so
    that one pass over the pairs finds those that are not known. NULL never
    equals, so a pair with a NULL always counts as new (a NULL member adds 0).
    Keys with no new pair have no row. The pairs are shuffled in full, which
    spreads a crawler address over many tasks.
    """
    days = F.array(F.struct(F.col("ds"), F.lit(False).alias("_known")), F.struct(next_day("ds").alias("ds"), F.lit(True).alias("_known")))
    seen = pairs.select(key, member, F.inline(days)).groupBy("ds", key, member).agg(F.min("_known").alias("_before_only"), F.max("_known").alias("_known"))
    unequal = F.col("ds").isNull() | F.col(key).isNull() | F.col(member).isNull()
    fresh = seen.where(~F.col("_before_only") & (~F.col("_known") | unequal))
    return fresh.groupBy("ds", key).agg(F.count(member).alias("new_owner_cnt"))


def new_member_ratio(df: DataFrame, new: str = "new_owner_cnt", covered: str = "owner_id_cnt") -> DataFrame:
    """Add ``new_owner_ratio``: new ÷ covered as whole-percent text, or
    ``MISS_OWNER_INFO`` when covered is 0 or new is unknown."""
    n, c = F.col(new), F.col(covered)
    ratio = (F.when((c == 0) | n.isNull(), F.lit(MISSING_OWNER_INFO))
             .when((c != 0) & n.isNotNull(), percent_text(n, c)))
    return df.withColumn("new_owner_ratio", ratio)


def threshold_gate(df: DataFrame, minimums: Mapping[str, int]) -> DataFrame:
    """Rows reaching any minimum; a NULL fails only its own test."""
    cond: Column = F.lit(False)
    for column, minimum in minimums.items():
        cond = cond | F.coalesce(F.col(column) >= F.lit(minimum), F.lit(False))
    return df.where(cond)
