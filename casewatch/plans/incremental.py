"""Incremental upkeep of the prior's counts, one merged load day at a time.

``seller_app_prior_incremental`` keeps the distinct (seller, app, order)
facts of every merged load day in a state table, so the prior is counted from
the compact state instead of rescanning the raw call history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewatch.functions.columns import rounded_units, units_to_double
from casewatch.plans import schemas
from casewatch.plans.context import JobContext
from casewatch.sources.sinks import TableStore, cut_lineage, done_days, mark_days_done, write_days
from casewatch.sources.tables import CASE_CALLS

BASE_DATE = "20261015"
STATE_TABLE = "seller_app_order_state"


def priors_from_counts(counts: DataFrame) -> DataFrame:
    """(seller_id, appkey, app_so_cnt) → adds the seller's total and the prior."""
    total = F.sum("app_so_cnt").over(Window.partitionBy("seller_id"))
    out = counts.withColumn("total_call", total)
    prior = units_to_double(rounded_units("app_so_cnt", "total_call", 5), 5)
    return out.select("seller_id", "appkey", "app_so_cnt", "total_call", prior.alias("app_prior_prob"))


def null_safe_anti(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return left.join(right, cond, "left_anti")


# ---------------------------------------------------------------- merged load days


NICK_TABLE = "seller_nick_state"
ORDER_KEYS = ["seller_id", "appkey", "order_id"]
NICK_KEYS = ["seller_id", "seller_nick"]


def _merge_chunk(store: TableStore, rows: DataFrame, table: str, schema, keys: list[str], chunk: list[str],
                 later_days_stored: bool = True) -> None:
    """Merge the ``chunk`` days' distinct ``keys`` facts: every fact ends up under its earliest merged load day.

    Facts of the chunk already stored under an earlier day stay there; facts
    stored under a later day move to the chunk day, and the later partitions
    they leave are rewritten without them. The chunk's own partitions are
    rebuilt from its rows, so a merge stopped half-way is simply redone.
    """
    facts = rows.where(F.col("ds").isin(chunk)).groupBy(*keys).agg(F.min("ds").alias("ds"))
    older = (store.read_table(table, schema).where(~F.col("ds").isin(chunk))
             .select(*keys, F.col("ds").alias("old_ds")))
    cond = None
    for k in keys:
        c = facts[k].eqNullSafe(older[k])
        cond = c if cond is None else cond & c
    joined = facts.join(older, cond, "left").select(*[facts[k] for k in keys], facts["ds"], older["old_ds"])
    inserts = joined.where(F.col("old_ds").isNull() | (F.col("old_ds") > F.col("ds"))).select(*keys, "ds")
    if not later_days_stored:
        # Merging in day order (the daily case): nothing stored can be later than the chunk.
        write_days(store, inserts, table, schema, chunk)
        return
    moved = joined.where(F.col("old_ds") > F.col("ds")).select(*keys, F.col("old_ds").alias("ds")).persist()
    try:
        left_days = sorted(r[0] for r in moved.select("ds").distinct().collect())
        if left_days:
            remaining = null_safe_anti(store.read_table(table, schema).where(F.col("ds").isin(left_days)),
                                       moved, keys + ["ds"])
            # The days being left are rewritten from their own files, so cut the lineage first.
            merged = cut_lineage(inserts.unionByName(remaining.select(*keys, "ds")))
        else:
            merged = inserts
        write_days(store, merged, table, schema, sorted(set(chunk) | set(left_days)))
    finally:
        moved.unpersist()


def merge_load_days(store: TableStore, case_calls: DataFrame, days: list[str], chunk_days: int = 16) -> None:
    """Merge the calls of ``days`` into the fact state, resumably.

    Two fact tables are kept: distinct (seller, app, order) and distinct
    (seller, nickname), NULLs being values. Each fact is stored once, under
    the earliest load day merged so far that holds it, so merging a day
    twice, or days out of order, leaves the same state as merging them in
    order. Merged days are recorded; a merge stopped part-way is finished by
    the next call, which skips the recorded days.
    """
    done = done_days(store, STATE_TABLE)
    todo = sorted(d for d in set(days) if d not in done)
    nick_rows = case_calls.where(F.col("seller_nick").isNotNull())
    for i in range(0, len(todo), chunk_days):
        chunk = todo[i:i + chunk_days]
        later = any(d > chunk[0] for d in done)
        _merge_chunk(store, case_calls, STATE_TABLE, schemas.SELLER_APP_ORDER_STATE, ORDER_KEYS, chunk, later)
        _merge_chunk(store, nick_rows, NICK_TABLE, schemas.SELLER_NICK_STATE, NICK_KEYS, chunk, later)
        mark_days_done(store, STATE_TABLE, chunk)
        done |= set(chunk)


def _state_counts(store: TableStore, base_date: str | None) -> DataFrame:
    state = store.read_table(STATE_TABLE, schemas.SELLER_APP_ORDER_STATE)
    if base_date is not None:
        state = state.where(F.col("ds") <= F.lit(base_date))
    return state.groupBy("seller_id", "appkey").agg(F.count("order_id").alias("app_so_cnt"))


def counts_from_state(store: TableStore, base_date: str | None = None) -> DataFrame:
    """Per-(seller, app) distinct orders and priors of non-NULL sellers, up to ``base_date``.

    Every fact is stored once under its earliest load day, so the history up
    to a day is the partitions up to it and a plain count gives the distinct
    orders: no distinct-count shuffle is needed.
    """
    return priors_from_counts(_state_counts(store, base_date).where(F.col("seller_id").isNotNull()))


def prior_from_state(store: TableStore, base_date: str, event_date: str) -> DataFrame:
    """The prior table of history ``ds ≤ base_date``, from the fact state.

    Equal to scanning the calls for that history: same rows (NULL sellers
    included, with a NULL prior), same counts, same nicknames.
    """
    counts = _state_counts(store, base_date)
    total = F.when(F.col("seller_id").isNotNull(), F.sum("app_so_cnt").over(Window.partitionBy("seller_id")))
    counted = counts.withColumn("total_call", total)
    nicks = (store.read_table(NICK_TABLE, schemas.SELLER_NICK_STATE).where(F.col("ds") <= F.lit(base_date))
             .groupBy(F.col("seller_id").alias("_seller")).agg(F.max("seller_nick").alias("seller_nick")))
    joined = counted.join(nicks, counted["seller_id"].eqNullSafe(nicks["_seller"]), "left")
    prior = units_to_double(rounded_units("app_so_cnt", "total_call", 5), 5)
    return joined.select(F.lit(event_date).alias("event_date"), "seller_id", "seller_nick", "appkey",
                         prior.alias("app_prior_prob"))


def seller_app_prior_incremental(spark: SparkSession, source_dir: str, base_date: str = BASE_DATE,
                                 out_root: str | None = None) -> DataFrame:
    """Merge every load day up to ``base_date`` not merged yet, then return the
    per-(seller, app) counts and priors of the history up to ``base_date``."""
    ctx = JobContext(spark, source_dir, out_root)
    calls = ctx.table(CASE_CALLS)
    merge_load_days(ctx.store, calls, load_days(calls, base_date))
    return counts_from_state(ctx.store, base_date)


def load_days(case_calls: DataFrame, base_date: str) -> list[str]:
    """The load days present up to ``base_date`` (one small distinct over ``ds``)."""
    return sorted(r[0] for r in case_calls.where(F.col("ds") <= F.lit(base_date)).select("ds").distinct().collect())
