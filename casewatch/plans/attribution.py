"""Jobs over case calls: the daily Bayesian attribution and its companions.

Each public function takes the session and the folder holding the source
tables, plus the run's days, and returns a DataFrame. The daily jobs also
write their day's partition and return it as read back from the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewatch.functions.columns import (
    day_from_number,
    day_key,
    day_range,
    day_start,
    rounded_units,
    shift_day,
    today_key,
    units_to_double,
)
from casewatch.operators import attribution as attr
from casewatch.plans import incremental, schemas
from casewatch.plans.context import JobContext
from casewatch.sources.sinks import backfill
from casewatch.sources.tables import CASE_CALLS, ORDER_EVENTS

# The example run: history up to 20261007, cases from 20261008, run on 20261010.
BIZDATE = "20261010"
BASE_DATE = "20261007"
CASE_DATE = "20261008"

PRIOR_TABLE = "seller_app_prior"
POSTERIOR_TABLE = "seller_app_posterior"


# ---------------------------------------------------------------- daily jobs


def write_prior(ctx: JobContext, base_date: str, run_date: str, history: str = "scan") -> None:
    """Overwrite prior partition ``ds = run_date``, stamped with the day before.

    ``history="scan"`` counts the calls of every load day up to ``base_date``;
    ``history="state"`` first merges any load day not merged yet into the fact
    state and counts the state instead, which never rescans the raw history.
    Both give the same partition.
    """
    calls = ctx.table(CASE_CALLS)
    if history == "state":
        incremental.merge_load_days(ctx.store, calls, incremental.load_days(calls, base_date))
        prior = incremental.prior_from_state(ctx.store, base_date, shift_day(run_date, -1))
    elif history == "scan":
        prior = attr.seller_app_prior(calls, base_date, shift_day(run_date, -1))
    else:
        raise ValueError(f"history must be 'scan' or 'state', got {history!r}")
    ctx.store.overwrite_partition(prior, PRIOR_TABLE, schemas.SELLER_APP_PRIOR, run_date)


def read_prior(ctx: JobContext, run_date: str) -> DataFrame:
    return ctx.store.read_partition(PRIOR_TABLE, schemas.SELLER_APP_PRIOR, run_date).drop("ds")


def write_posterior(ctx: JobContext, bizdate: str, case_date: str) -> None:
    """Overwrite posterior partition ``ds = bizdate`` from the stored prior of that day."""
    posterior = attr.seller_app_posterior(ctx.table(CASE_CALLS), read_prior(ctx, bizdate), case_date)
    ctx.store.overwrite_partition(posterior, POSTERIOR_TABLE, schemas.SELLER_APP_POSTERIOR, bizdate)


def read_posterior(ctx: JobContext, bizdate: str) -> DataFrame:
    return ctx.store.read_partition(POSTERIOR_TABLE, schemas.SELLER_APP_POSTERIOR, bizdate).drop("ds")


def seller_app_prior(spark: SparkSession, source_dir: str, base_date: str = BASE_DATE,
                     run_date: str | None = BIZDATE, out_root: str | None = None, history: str = "scan") -> DataFrame:
    """Daily prior job: each app's share of a seller's historical case orders.

    History is every call loaded on or before ``base_date``. The partition
    ``ds = run_date`` (today when not given) is overwritten and returned.
    """
    run_date = run_date or today_key()
    ctx = JobContext(spark, source_dir, out_root)
    write_prior(ctx, base_date, run_date, history)
    return read_prior(ctx, run_date)


def case_app_bayes_model(spark: SparkSession, source_dir: str, bizdate: str = BIZDATE,
                         base_date: str = BASE_DATE, case_date: str = CASE_DATE,
                         out_root: str | None = None, history: str = "scan") -> DataFrame:
    """The daily attribution job: store the prior, then the posterior from it.

    Both partitions ``ds = bizdate`` are overwritten, so a run stopped part-way
    is finished by running the day again. Returns the stored posterior.
    ``history="state"`` takes the prior from the incremental fact state.
    """
    ctx = JobContext(spark, source_dir, out_root)
    write_prior(ctx, base_date, bizdate, history)
    write_posterior(ctx, bizdate, case_date)
    return read_posterior(ctx, bizdate)


def seller_app_posterior(spark: SparkSession, source_dir: str, bizdate: str = BIZDATE,
                         case_date: str = CASE_DATE, base_date: str = BASE_DATE,
                         out_root: str | None = None) -> DataFrame:
    """Posterior job: reads the prior partition of ``bizdate`` and stores the posterior.

    The prior partition is built first when the store does not hold it yet.
    """
    ctx = JobContext(spark, source_dir, out_root)
    if bizdate not in ctx.store.partitions(PRIOR_TABLE, schemas.SELLER_APP_PRIOR):
        write_prior(ctx, base_date, bizdate)
    write_posterior(ctx, bizdate, case_date)
    return read_posterior(ctx, bizdate)


# ---------------------------------------------------------------- building blocks


def _posterior(spark: SparkSession, source_dir: str, base_date: str, case_date: str) -> DataFrame:
    calls = JobContext(spark, source_dir).table(CASE_CALLS)
    prior = attr.seller_app_prior(calls, base_date, base_date)
    return attr.seller_app_posterior(calls, prior, case_date)


def seller_app_order_counts(spark: SparkSession, source_dir: str, base_date: str = BASE_DATE) -> DataFrame:
    """Per seller and app: historical distinct case orders, the seller's summed
    total (the prior's divisor) and the seller's true distinct orders."""
    calls = JobContext(spark, source_dir).table(CASE_CALLS)
    hist = attr.history_rows(calls, base_date).where(F.col("seller_id").isNotNull())
    counts = attr.seller_app_counts(hist)
    # The seller's true distinct orders, aggregated separately so no window
    # needs a distinct count.
    seller_orders = hist.groupBy("seller_id").agg(F.count_distinct("order_id").alias("seller_orders"))
    return counts.join(seller_orders, "seller_id", "inner").select(
        "seller_id", "appkey", "app_so_cnt", "total_call", "seller_orders",
    )


def case_day_app_likelihood(spark: SparkSession, source_dir: str, case_date: str = CASE_DATE) -> DataFrame:
    """Per case day and seller, each calling app's share of the day's case orders."""
    calls = JobContext(spark, source_dir).table(CASE_CALLS)
    return attr.daily_likelihood(calls, case_date).select(
        "create_date", "seller_id", "seller_nick", "appkey", "app_order_cnt", "seller_order_sum", "app_base_prob",
    )


def case_app_scores(spark: SparkSession, source_dir: str, case_date: str = CASE_DATE,
                    base_date: str = BASE_DATE) -> DataFrame:
    """Unnormalised scores: likelihood × prior, with unseen apps given prior 1."""
    calls = JobContext(spark, source_dir).table(CASE_CALLS)
    prior = attr.seller_app_prior(calls, base_date, base_date)
    scores = attr.apply_prior(attr.daily_likelihood(calls, case_date), prior)
    return scores.select(
        "create_date", "seller_id", "seller_nick", F.col("appkey").alias("case_appkey"),
        "app_base_prob", "app_prior_prob", "s_bayes_app_prob",
    )


def _with_top_flag(posterior: DataFrame) -> DataFrame:
    w = Window.partitionBy("event_date", "seller_id")
    return (posterior
            .withColumn("_best", F.max("app_poster_prob").over(w))
            .withColumn("n_apps", F.count(F.lit(1)).over(w))
            .withColumn("is_top", F.coalesce(F.col("app_poster_prob") == F.col("_best"), F.lit(False))))


def seller_top_suspect_app(spark: SparkSession, source_dir: str, base_date: str = BASE_DATE,
                           case_date: str = CASE_DATE) -> DataFrame:
    """Per case day and seller, the app(s) with the highest posterior, ties kept."""
    ranked = _with_top_flag(_posterior(spark, source_dir, base_date, case_date))
    return ranked.where("is_top").select("event_date", "seller_id", "appkey", "app_poster_prob", "n_apps")


def app_expected_incidents(spark: SparkSession, source_dir: str, base_date: str = BASE_DATE,
                           case_date: str = CASE_DATE) -> DataFrame:
    """Per case day and app: sellers touched, expected attributable cases
    (summed posteriors) and how often the app is the top suspect."""
    ranked = _with_top_flag(_posterior(spark, source_dir, base_date, case_date))
    # Summing exact thousandths keeps the total independent of row order.
    units = F.round(F.col("app_poster_prob") * F.lit(1000.0)).cast("long")
    return ranked.groupBy("event_date", "appkey").agg(
        F.count(F.lit(1)).alias("case_sellers"),
        F.coalesce(units_to_double(F.sum(units), 3), F.lit(0.0)).alias("expected_cases"),
        F.count(F.when(F.col("is_top"), 1)).alias("top_suspect_sellers"),
    )


def seller_new_case_apps(spark: SparkSession, source_dir: str, case_date: str = CASE_DATE,
                         base_date: str = BASE_DATE) -> DataFrame:
    """Apps calling a seller's case orders that never called that seller's orders in history."""
    calls = JobContext(spark, source_dir).table(CASE_CALLS)
    known = (attr.history_rows(calls, base_date)
             .where(F.col("seller_id").isNotNull() & F.col("appkey").isNotNull())
             .select("seller_id", "appkey").distinct())
    case = (attr.case_rows(calls, case_date).where(F.col("seller_id").isNotNull())
            .groupBy(day_key("gmt_create").alias("create_date"), "seller_id", "appkey")
            .agg(F.count_distinct("order_id").alias("case_orders")))
    # An anti-join: NULL appkeys never match, so they are always new.
    return case.join(known, ["seller_id", "appkey"], "left_anti").select(
        "create_date", "seller_id", "appkey", "case_orders",
    )


def seller_nick_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers seen under two or more shop nicknames, with their first and last load day."""
    calls = JobContext(spark, source_dir).table(CASE_CALLS)
    per_nick = (calls.where(F.col("seller_id").isNotNull() & F.col("seller_nick").isNotNull())
                .groupBy("seller_id", "seller_nick")
                .agg(F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds")))
    return (per_nick.groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("nick_count"),
                 F.array_sort(F.collect_list("seller_nick")).alias("nicks"),
                 F.min("first_ds").alias("first_ds"), F.max("last_ds").alias("last_ds"))
            .where(F.col("nick_count") >= 2))


def _create_day(col: str = "gmt_create"):
    return F.to_date(F.col(col))


def case_calls_load_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and orders per load day by days between order creation and load."""
    calls = JobContext(spark, source_dir).table(CASE_CALLS)
    load_day = F.to_date(F.try_to_timestamp(F.col("ds"), F.lit("yyyyMMdd")))
    lag = F.datediff(load_day, _create_day()).cast("int")
    return calls.groupBy("ds", lag.alias("lag_days")).agg(
        F.count(F.lit(1)).alias("call_rows"), F.count_distinct("order_id").alias("orders"),
    )


def case_calls_window_gap(spark: SparkSession, source_dir: str, base_date: str = BASE_DATE,
                          case_date: str = CASE_DATE) -> DataFrame:
    """Calls in neither the prior's history nor the posterior's case window."""
    calls = JobContext(spark, source_dir).table(CASE_CALLS)
    in_history = F.col("ds") <= F.lit(base_date)
    in_case = (F.col("ds") >= F.lit(case_date)) & F.coalesce(F.col("gmt_create") >= day_start(case_date), F.lit(False))
    return (calls.where(~in_history & ~in_case)
            .groupBy("ds", day_key("gmt_create").alias("create_date"))
            .agg(F.count(F.lit(1)).alias("call_rows"), F.count_distinct("order_id").alias("orders")))


def app_pair_shared_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of apps that called the same case orders, and how many.

    Calls are first reduced to distinct (order, app) pairs, so repeated calls
    and reloads cost nothing; each order then pairs only its own few apps. The
    pair counts are aggregated map-side before the shuffle on the app pair.
    """
    calls = JobContext(spark, source_dir).table(CASE_CALLS).where(
        F.col("appkey").isNotNull() & F.col("order_id").isNotNull())
    order_apps = calls.select("order_id", "appkey").distinct()
    app_orders = order_apps.groupBy("appkey").agg(F.count(F.lit(1)).alias("n_orders"))
    a = order_apps.select("order_id", F.col("appkey").alias("app_a"))
    b = order_apps.select("order_id", F.col("appkey").alias("app_b"))
    pairs = a.join(b, "order_id").where(F.col("app_a") < F.col("app_b"))
    order_sellers = calls.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct()
    # One pass over the pairs: both distinct counts come from the same aggregation.
    per_pair = (pairs.join(order_sellers, "order_id", "left")
                .groupBy("app_a", "app_b")
                .agg(F.count_distinct("order_id").alias("shared_orders"), F.count_distinct("seller_id").alias("sellers")))
    na = app_orders.select(F.col("appkey").alias("app_a"), F.col("n_orders").alias("app_a_orders"))
    nb = app_orders.select(F.col("appkey").alias("app_b"), F.col("n_orders").alias("app_b_orders"))
    return (per_pair.join(na, "app_a").join(nb, "app_b")
            .select("app_a", "app_b", "shared_orders", "sellers", "app_a_orders", "app_b_orders"))


def app_seller_reach_approx(spark: SparkSession, source_dir: str, log_buckets: int = 14) -> DataFrame:
    """Approximate distinct sellers per (order day, app), within 5 %.

    The sketch is merged map-side, so a hot app costs one small sketch per task.
    """
    calls = JobContext(spark, source_dir).table(CASE_CALLS)
    return (calls.where(F.col("appkey").isNotNull() & F.col("gmt_create").isNotNull())
            .groupBy(day_key("gmt_create").alias("create_date"), "appkey")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("seller_id", log_buckets)).cast("double").alias("sellers_est")))


def app_title_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apps seen under two or more exact titles in case calls."""
    calls = JobContext(spark, source_dir).table(CASE_CALLS)
    titles = calls.where(F.col("appkey").isNotNull() & F.col("title").isNotNull()).select("appkey", "title").distinct()
    return (titles.groupBy("appkey")
            .agg(F.count(F.lit(1)).alias("title_count"), F.array_sort(F.collect_list("title")).alias("titles"))
            .where(F.col("title_count") >= 2))


# ---------------------------------------------------------------- order events


#: Tasks that one seller's addresses are spread over at most.
SELLER_PARTS = 32


def seller_ip_order_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each receiving address's share of a seller's pulled orders (5 places).

    A seller can have any number of addresses, so its total is joined back to
    ``SELLER_PARTS`` parts of them instead of passing them all through one window.
    """
    events = JobContext(spark, source_dir).table(ORDER_EVENTS)
    rows = events.where((F.col("type") == "order_id") & F.col("owner_id").isNotNull()
                        & F.col("dst_addr").isNotNull() & F.col("order_id").isNotNull())
    counted = rows.groupBy("owner_id", "dst_addr").agg(F.count_distinct("order_id").alias("order_cnt"))
    totals = (counted.groupBy("owner_id").agg(F.sum("order_cnt").alias("owner_total"))
              .withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SELLER_PARTS - 1)))))
    shares = counted.withColumn("_part", F.pmod(F.hash("dst_addr"), F.lit(SELLER_PARTS))).join(totals, ["owner_id", "_part"])
    share = units_to_double(rounded_units("order_cnt", "owner_total", attr.SHARE_SCALE), attr.SHARE_SCALE)
    return shares.select("owner_id", "dst_addr", "order_cnt", "owner_total", share.alias("ip_share"))



# ---------------------------------------------------------------- backfill

RANGE_FIRST = "20260910"
RANGE_LAST = "20261015"
HISTORY_LAG = 3
CASE_LAG = 2


def _with_ds_from_run_day(df: DataFrame) -> DataFrame:
    return df.withColumn("ds", day_from_number("b")).drop("b")


def case_app_bayes_model_range(spark: SparkSession, source_dir: str, first: str = RANGE_FIRST,
                               last: str = RANGE_LAST, out_root: str | None = None,
                               chunk_days: int = 31, run_id: str | None = None) -> DataFrame:
    """Backfill of the daily attribution for every run day b in ``[first, last]``.

    Run day b uses history ``ds ≤ b − 3`` and case window from ``b − 2``, as
    the daily job would. Each chunk of run days is one plan over the calls
    (no per-day rescans of the history); the prior partitions are written
    first and the posterior of each day is computed from its stored prior.
    Both tables are the daily job's; ``run_id`` resumes a stopped run.
    """
    ctx = JobContext(spark, source_dir, out_root)
    calls = ctx.table(CASE_CALLS)
    days = day_range(first, last)

    def priors(chunk: list[str]) -> DataFrame:
        p = attr.prior_by_run_day(calls, chunk[0], chunk[-1], HISTORY_LAG)
        return _with_ds_from_run_day(p)

    def posteriors(chunk: list[str]) -> DataFrame:
        stored = (ctx.store.read_table(PRIOR_TABLE, schemas.SELLER_APP_PRIOR)
                  .where(F.col("ds").isin(chunk))
                  .withColumn("b", F.unix_date(F.to_date("ds", "yyyyMMdd"))))
        return _with_ds_from_run_day(attr.posterior_by_run_day(calls, stored, chunk[0], chunk[-1], CASE_LAG))

    backfill(ctx.store, PRIOR_TABLE, schemas.SELLER_APP_PRIOR, days, priors, chunk_days, run_id)
    backfill(ctx.store, POSTERIOR_TABLE, schemas.SELLER_APP_POSTERIOR, days, posteriors, chunk_days, run_id)
    stored = ctx.store.read_table(POSTERIOR_TABLE, schemas.SELLER_APP_POSTERIOR)
    return stored.where(F.col("ds").between(first, last)).select(
        "ds", *[f.name for f in schemas.SELLER_APP_POSTERIOR.fields])


def seller_posterior_revisions(spark: SparkSession, source_dir: str, first: str = RANGE_FIRST,
                               last: str = RANGE_LAST) -> DataFrame:
    """Posteriors that changed from one run day to the next for the same case day,
    seller and app, as late-loaded calls arrive: how stable an attribution is.

    Run days use the backfill's cut-offs (history to b − 3, cases from b − 2);
    all run days are one plan. Only pairs present on both run days are compared,
    and a change to or from NULL counts as a change.
    """
    calls = JobContext(spark, source_dir).table(CASE_CALLS)
    prior = attr.prior_by_run_day(calls, first, last, HISTORY_LAG)
    post = attr.posterior_by_run_day(calls, prior, first, last, CASE_LAG)
    keys = ["event_date", "seller_id", "appkey"]
    now = post.select("b", *keys, F.col("app_poster_prob").alias("new_posterior"))
    before = post.select((F.col("b") + 1).alias("b"), *keys, F.col("app_poster_prob").alias("prev_posterior"))
    cond = (now["b"] == before["b"]) & (now["event_date"] == before["event_date"]) & (now["seller_id"] == before["seller_id"])
    cond = cond & now["appkey"].eqNullSafe(before["appkey"])
    changed = now.join(before, cond, "inner").where(~now["new_posterior"].eqNullSafe(before["prev_posterior"]))
    return changed.select(F.date_format(F.date_from_unix_date(now["b"]), "yyyyMMdd").alias("ds"),
                          now["event_date"], now["seller_id"], now["appkey"], "prev_posterior", "new_posterior")


def case_order_pullers(spark: SparkSession, source_dir: str, case_date: str = CASE_DATE) -> DataFrame:
    """Per case day and seller: the case orders, how many of them some address
    also pulled (an access event for the same order and seller), and how many
    distinct addresses did — links the app attribution to the traffic report.

    Case rows are the attribution's case window. Both sides are first reduced
    to distinct (order, seller) and (order, seller, address) keys, so repeated
    calls and redelivered events cost nothing, and the join hashes on the
    order, which spreads hot sellers and crawler addresses alike.
    """
    ctx = JobContext(spark, source_dir)
    case = (attr.case_rows(ctx.table(CASE_CALLS), case_date)
            .where(F.col("seller_id").isNotNull() & F.col("order_id").isNotNull())
            .select(day_key("gmt_create").alias("create_date"), "seller_id", "order_id").distinct())
    pulls = (ctx.table(ORDER_EVENTS).where(F.col("order_id").isNotNull() & F.col("owner_id").isNotNull())
             .select("order_id", F.col("owner_id").alias("seller_id"), "dst_addr").distinct()
             .withColumn("_pulled", F.lit(True)))
    joined = case.join(pulls, ["order_id", "seller_id"], "left")
    return joined.groupBy("create_date", "seller_id").agg(
        F.count_distinct("order_id").alias("case_orders"),
        F.count_distinct(F.when(F.col("_pulled"), F.col("order_id"))).alias("pulled_orders"),
        F.count_distinct("dst_addr").alias("addresses"),
    )
