"""Bayesian attribution of security cases to the apps that called the orders.

For a seller, the *prior* of an app is its share of the seller's historical
case orders; the *likelihood* on a case day is its share of that day's case
orders; the score is their product and the *posterior* is the score divided
by the sum of the seller-day's scores.

Shares are counted per (group, member) with an exact distinct count, then the
group's total is put on each member row with a window. Counting first leaves
one row per (seller, app) before the window, so even a seller holding a third
of all calls only sends a few rows per app through the window's shuffle; the
distinct count itself is shuffled on (seller, app, order), which spreads a hot
seller over many tasks.

Probabilities travel as exact integers (units of 10^-5 for shares, 10^-3 for
scores) and only become doubles at the output, so staged rounding matches
decimal arithmetic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewatch.functions.columns import (
    day_from_number,
    day_key,
    day_start,
    double_to_units,
    rounded_units,
    units_to_double,
)
from casewatch.sources.tables import scan_partition_range

SHARE_SCALE = 5
SCORE_SCALE = 3


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def window_group_total(df: DataFrame, group: Sequence[str], value: str, out: str,
                       require_group: Sequence[str] = ()) -> DataFrame:
    """Put the group's ``sum(value)`` on every member row.

    Columns in ``require_group`` must be non-NULL for the total to exist: a
    window groups NULL keys together, an equi-join back to the totals would
    not, and callers that follow the join semantics ask for NULL instead.
    """
    total = F.sum(F.col(value)).over(Window.partitionBy(*_cols(group)))
    valid = F.lit(True)
    for c in require_group:
        valid = valid & F.col(c).isNotNull()
    return df.withColumn(out, F.when(valid, total))


def distinct_share(df: DataFrame, group: Sequence[str], member: str, item: str,
                   count_col: str, total_col: str, share_col: str, *,
                   label: str | None = None, label_out: str | None = None,
                   scale: int = SHARE_SCALE, require_group: Sequence[str] = ()) -> DataFrame:
    """Each member's distinct items ÷ the sum of those counts over its group.

    An item shared by two members counts for both, so the divisor can exceed
    the group's distinct items. NULL items are not counted; a NULL member is a
    member like any other. ``label`` is carried as its greatest non-NULL
    value over the whole group. Adds the count (long), the group total (long)
    and the share, in units of 10^-scale, under ``share_col`` + ``_units``.
    """
    aggs = [F.count_distinct(F.col(item)).alias(count_col)]
    if label:
        aggs.append(F.max(F.col(label)).alias("_label"))
    counted = df.groupBy(*_cols(group), F.col(member)).agg(*aggs)
    w = Window.partitionBy(*_cols(group))
    valid = F.lit(True)
    for c in require_group:
        valid = valid & F.col(c).isNotNull()
    counted = counted.withColumn(total_col, F.when(valid, F.sum(F.col(count_col)).over(w)))
    if label:
        counted = counted.withColumn(label_out or label, F.max(F.col("_label")).over(w)).drop("_label")
    units = rounded_units(F.col(count_col), F.col(total_col), scale)
    return counted.withColumn(share_col + "_units", units).withColumn(share_col, units_to_double(units, scale))


def history_rows(case_calls: DataFrame, base_date: str) -> DataFrame:
    """Calls loaded on or before ``base_date``: the prior's whole history."""
    return scan_partition_range(case_calls, end=base_date)


def case_rows(case_calls: DataFrame, case_date: str) -> DataFrame:
    """Calls loaded on or after ``case_date`` on orders created on or after it.

    The creation bound is applied to the raw timestamp so it reaches the scan.
    There is no upper bound, so a later re-run sees more days.
    """
    return scan_partition_range(case_calls, start=case_date).where(F.col("gmt_create") >= day_start(case_date))


def seller_app_counts(history: DataFrame) -> DataFrame:
    """Per (seller_id, appkey): distinct orders, the seller's summed total, nick.

    Columns: seller_id, appkey, seller_nick, app_so_cnt, total_call, and the
    prior share (``app_prior_prob`` and its units).
    """
    return distinct_share(
        history, ["seller_id"], "appkey", "order_id",
        count_col="app_so_cnt", total_col="total_call", share_col="app_prior_prob",
        label="seller_nick", require_group=["seller_id"],
    )


def seller_app_prior(case_calls: DataFrame, base_date: str, event_date: str) -> DataFrame:
    """The prior table: each app's share of a seller's historical case orders.

    Columns: event_date, seller_id, seller_nick, appkey, app_prior_prob.
    """
    counts = seller_app_counts(history_rows(case_calls, base_date))
    return counts.select(
        F.lit(event_date).alias("event_date"), "seller_id", "seller_nick", "appkey", "app_prior_prob",
    )


def daily_likelihood(case_calls: DataFrame, case_date: str) -> DataFrame:
    """Per case day and seller, each app's share of the day's case orders.

    Columns: create_date, seller_id, seller_nick, appkey, app_order_cnt,
    seller_order_sum, app_base_prob (and its units).
    """
    rows = case_rows(case_calls, case_date).withColumn("create_date", day_key("gmt_create"))
    return distinct_share(
        rows, ["create_date", "seller_id"], "appkey", "order_id",
        count_col="app_order_cnt", total_col="seller_order_sum", share_col="app_base_prob",
        label="seller_nick", require_group=["seller_id"],
    )


def apply_prior(likelihood: DataFrame, prior: DataFrame, default: float = 1.0) -> DataFrame:
    """Multiply each case-day likelihood by the seller's prior for the app.

    The prior is looked up by (seller_id, appkey); a missing or NULL prior,
    or a NULL key, counts as ``default`` (1: an app new to a seller gets the
    largest weight). The product is rounded to 3 places.

    The prior grows with the number of sellers, so it is never forced into a
    broadcast; adaptive execution picks the join from measured sizes.
    """
    p = prior.where(F.col("seller_id").isNotNull() & F.col("appkey").isNotNull()).select(
        "seller_id", "appkey", F.col("app_prior_prob").alias("_prior"),
    )
    joined = likelihood.join(p, ["seller_id", "appkey"], "left")
    default_units = int(round(default * 10**SHARE_SCALE))
    prior_units = F.coalesce(double_to_units("_prior", SHARE_SCALE), F.lit(default_units).cast("long"))
    score_units = rounded_units(
        F.col("app_base_prob_units") * prior_units, F.lit(10 ** (2 * SHARE_SCALE)), SCORE_SCALE,
    )
    return (joined
            .withColumn("app_prior_prob", units_to_double(prior_units, SHARE_SCALE))
            .withColumn("s_bayes_app_prob_units", score_units)
            .withColumn("s_bayes_app_prob", units_to_double(score_units, SCORE_SCALE))
            .drop("_prior"))


def normalize_posterior(scores: DataFrame) -> DataFrame:
    """Evidence = sum of the seller-day's rounded scores; posterior = score ÷ evidence.

    Rows with a NULL seller_id yield nothing. Because the scores are rounded
    before they are summed, posteriors need not total exactly 1, and an
    evidence of 0 gives a NULL posterior.

    Columns: event_date, seller_id, seller_nick, appkey, s_bayes_app_prob,
    s_bayes_prob, app_poster_prob.
    """
    s = scores.where(F.col("seller_id").isNotNull())
    evidence = F.sum("s_bayes_app_prob_units").over(Window.partitionBy("create_date", "seller_id"))
    s = s.withColumn("_evidence", evidence)
    return s.select(
        F.col("create_date").alias("event_date"), "seller_id", "seller_nick", "appkey",
        "s_bayes_app_prob",
        units_to_double("_evidence", SCORE_SCALE).alias("s_bayes_prob"),
        units_to_double(rounded_units("s_bayes_app_prob_units", "_evidence", SCORE_SCALE), SCORE_SCALE)
        .alias("app_poster_prob"),
    )


def seller_app_posterior(case_calls: DataFrame, prior: DataFrame, case_date: str) -> DataFrame:
    """Posterior per (case day, seller, app) from the calls and a prior table."""
    return normalize_posterior(apply_prior(daily_likelihood(case_calls, case_date), prior))


# ---------------------------------------------------------------- backfills over run days
#
# A backfill over run days b needs, per b, the prior from history ds ≤ b − 3
# and the case window ds ≥ b − 2. Running the daily job once per b would scan
# the whole history once per day. Instead each fact is tagged with the run
# days it belongs to and expanded once: an order first loaded on day f counts
# in every prior with b ≥ f + 3; a case row counts in every run with
# b ≤ min(load day, creation day) + 2. Each expansion is bounded by the number
# of run days and is exactly as large as the outputs it feeds.


def _day_num(c: Column) -> Column:
    return F.unix_date(F.to_date(F.try_to_timestamp(c, F.lit("yyyyMMdd"))))


def _by_seller(df: DataFrame) -> DataFrame:
    """Deals rows out by seller, which holds for all later steps per seller, run day, case day and app.

    Done while there is one row per step of a count, so that the many rows per
    run day are made where they are needed and never shuffled between these
    steps. A seller has at most a row per app and pair of days here, however
    many calls it has.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "seller_id")


def _by_stretch(steps: DataFrame, *group: str) -> DataFrame:
    """Each step, once per stretch of run days (``_start`` to ``_end``) in which no step of its group begins or ends.

    A step holds on the run days ``_from`` to ``_to``; one that holds on none is
    left out. A group's totals stay the same within a stretch, so they are
    summed up once for it, and only the results are repeated per run day.
    """
    whole = Window.partitionBy(*group)
    starts = F.array_sort(F.array_union(F.collect_set("_from").over(whole), F.collect_set(F.col("_to") + 1).over(whole)))
    stretches = F.transform("_starts", lambda day, i: F.struct(day.alias("_start"), (F.get("_starts", i + 1) - 1).alias("_end")))
    own = F.filter(stretches, lambda s: s["_start"].between(F.col("_from"), F.col("_to")))
    return steps.where("_from <= _to").withColumn("_starts", starts).select("*", F.inline(own)).drop("_starts")


def prior_by_run_day(case_calls: DataFrame, first: str, last: str, history_lag: int = 3) -> DataFrame:
    """The prior table of every run day b in ``[first, last]``, history ds ≤ b − lag.

    Columns: b (day number), event_date, seller_id, seller_nick, appkey,
    app_so_cnt, total_call, app_prior_prob, app_prior_prob_units.
    """
    f_n, l_n = _day_int(first), _day_int(last)
    calls = case_calls.where(F.col("ds") <= F.lit(_day_text(l_n - history_lag))).withColumn("_dn", _day_num(F.col("ds")))
    firsts = calls.groupBy("seller_id", "appkey", "order_id").agg(F.min("_dn").alias("_f"))
    counts = firsts.groupBy("seller_id", "appkey", "_f").agg(F.count("order_id").alias("_c"))
    nicks = calls.where(F.col("seller_nick").isNotNull()).groupBy("seller_id", F.col("_dn").alias("_f")).agg(F.max("seller_nick").alias("_nick"))
    # A seller's nick changes by day like its counts: it goes along as one more member, marked by a NULL count.
    steps = _by_seller(counts.unionByName(nicks, allowMissingColumns=True)).withColumn("_is_app", F.col("_c").isNotNull())
    member = Window.partitionBy("seller_id", "_is_app", "appkey").orderBy("_f")
    so_far = member.rowsBetween(Window.unboundedPreceding, 0)
    steps = steps.select("seller_id", "appkey", "_is_app", F.sum("_c").over(so_far).alias("app_so_cnt"), F.max("_nick").over(so_far).alias("_nick"),
                         F.greatest(F.col("_f") + F.lit(history_lag), F.lit(f_n)).alias("_from"),
                         F.least(F.lead("_f").over(member) + F.lit(history_lag - 1), F.lit(l_n)).alias("_to"))
    seller = Window.partitionBy("seller_id", "_start")
    out = (_by_stretch(steps, "seller_id")
           .withColumns({"total_call": F.when(F.col("seller_id").isNotNull(), F.sum("app_so_cnt").over(seller)), "seller_nick": F.max("_nick").over(seller)})
           .where("_is_app"))
    out = out.withColumn("app_prior_prob_units", rounded_units("app_so_cnt", "total_call", SHARE_SCALE))
    out = out.select("seller_id", "seller_nick", "appkey", "app_so_cnt", "total_call", units_to_double("app_prior_prob_units", SHARE_SCALE).alias("app_prior_prob"),
                     "app_prior_prob_units", F.explode(F.sequence("_start", "_end")).alias("b"))
    return out.select("b", day_from_number(F.col("b") - 1).alias("event_date"), *out.columns[:-1])


def posterior_by_run_day(case_calls: DataFrame, prior: DataFrame, first: str, last: str, case_lag: int = 2) -> DataFrame:
    """Posterior of every run day b with case window from b − lag, from the run days' priors (with ``b``).

    A case row belongs to run b when both its load day and its creation day
    are ≥ b − lag, i.e. ``b ≤ min(load, creation) + lag``. Orders are counted
    per last valid day first; only these counts are repeated per run day.

    Columns: b, then the seven posterior columns.
    """
    f_n, l_n = _day_int(first), _day_int(last)
    rows = (case_calls.where(F.col("seller_id").isNotNull() & (F.col("ds") >= F.lit(_day_text(f_n - case_lag)))
                             & (F.col("gmt_create") >= day_start(_day_text(f_n - case_lag))))
            .withColumn("_created", F.unix_date(F.to_date("gmt_create")))
            .withColumn("_k", F.least(_day_num(F.col("ds")), F.col("_created"))))
    per_order = rows.groupBy("_created", "seller_id", "appkey", "order_id").agg(F.max("_k").alias("_k"))
    counts = per_order.groupBy("_created", "seller_id", "appkey", "_k").agg(F.count("order_id").alias("_c"))
    nicks = rows.where(F.col("seller_nick").isNotNull()).groupBy("_created", "seller_id", "_k").agg(F.max("seller_nick").alias("_nick"))
    priors = prior.where(F.col("seller_id").isNotNull() & F.col("appkey").isNotNull()).select(
        "seller_id", "appkey", F.col("b").alias("_prior_b"), double_to_units("app_prior_prob", SHARE_SCALE).alias("_prior"))

    # Nicks and priors go along as members without a count, so that no join has to bring them together with the counts.
    steps = _by_seller(counts.unionByName(nicks, allowMissingColumns=True).unionByName(priors, allowMissingColumns=True)).withColumn("_is_app", F.col("_c").isNotNull())
    # An app's priors become one value of its steps, so that they are not matched with the many rows per run day.
    known = F.collect_list(F.when(F.col("_prior").isNotNull(), F.struct("_prior_b", "_prior"))).over(Window.partitionBy("seller_id", "appkey"))
    steps = steps.withColumn("_priors", F.map_from_entries(known)).where(F.col("_created").isNotNull())
    later = Window.partitionBy("seller_id", "_created", "_is_app", "appkey").orderBy(F.col("_k").desc())
    so_far = later.rowsBetween(Window.unboundedPreceding, 0)
    steps = steps.select("seller_id", "_created", "appkey", "_is_app", "_priors", F.sum("_c").over(so_far).alias("_n"), F.max("_nick").over(so_far).alias("_nick"),
                         F.greatest(F.lead("_k").over(later) + F.lit(case_lag + 1), F.lit(f_n)).alias("_from"),
                         F.least(F.col("_k") + F.lit(case_lag), F.lit(l_n)).alias("_to"))
    stretch = Window.partitionBy("seller_id", "_created", "_start")
    cases = (_by_stretch(steps, "seller_id", "_created")
             .withColumns({"_total": F.sum("_n").over(stretch), "seller_nick": F.max("_nick").over(stretch)}).where("_is_app"))
    by_run = cases.select("seller_id", "_created", "seller_nick", "appkey", "_priors", rounded_units("_n", "_total", SHARE_SCALE).alias("_share"),
                          F.explode(F.sequence("_start", "_end")).alias("b"))

    prior_units = F.coalesce(F.try_element_at("_priors", F.col("b")), F.lit(10**SHARE_SCALE).cast("long"))
    score = rounded_units(F.col("_share") * prior_units, F.lit(10 ** (2 * SHARE_SCALE)), SCORE_SCALE)
    scored = by_run.select("b", "seller_id", "_created", "seller_nick", "appkey", score.alias("_s"))
    scored = scored.withColumn("_e", F.sum("_s").over(Window.partitionBy("seller_id", "_created", "b")))
    return scored.select(
        "b", day_from_number("_created").alias("event_date"), "seller_id", "seller_nick", "appkey",
        units_to_double("_s", SCORE_SCALE).alias("s_bayes_app_prob"),
        units_to_double("_e", SCORE_SCALE).alias("s_bayes_prob"),
        units_to_double(rounded_units("_s", "_e", SCORE_SCALE), SCORE_SCALE).alias("app_poster_prob"),
    )


def _day_int(day: str) -> int:
    import datetime as _dt
    return (_dt.datetime.strptime(day, "%Y%m%d").date() - _dt.date(1970, 1, 1)).days


def _day_text(n: int) -> str:
    import datetime as _dt
    return (_dt.date(1970, 1, 1) + _dt.timedelta(days=n)).strftime("%Y%m%d")
