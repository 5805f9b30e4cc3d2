"""How likely each app is to leak orders, weighed over all orders at once.

Each order was leaked by one of the apps that called it. An app's culpability p
is its share of all leaks; the shares that make the observed orders most likely
are found by expectation-maximisation: every order's leak is divided among its
apps in proportion to their present shares, and the divided leaks give the next
shares. A popular app that only ever calls orders together with a leaking one
so loses its share to it.

Orders called by the same apps are counted once with their number, which leaves
far fewer sets than orders for the rounds to go over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewatch.sources.sinks import cut_lineage


def leak_shares(order_apps: DataFrame, tolerance: float = 5e-4) -> DataFrame:
    """Per app of distinct ``order_apps`` (order_id, appkey): case_orders, sole_orders, culpability, expected_leaks.

    At the best shares no app's pull, the mean over all orders of 1 ÷ the
    summed shares of an order that it called, exceeds 1. Rounds go on until
    none exceeds 1 + ``tolerance``; that also bounds how far the likelihood per order is from its maximum.
    """
    sets = order_apps.groupBy("order_id").agg(F.array_sort(F.collect_list("appkey")).alias("apps")).groupBy("apps").agg(F.count("*").alias("orders"))
    members = cut_lineage(sets.withColumn("set", F.monotonically_increasing_id()).select("set", "orders", F.size("apps").alias("size"), F.explode("apps").alias("appkey")))
    counts = cut_lineage(members.groupBy("appkey").agg(F.sum("orders").alias("case_orders"), F.sum(F.when(F.col("size") == 1, F.col("orders")).otherwise(0)).alias("sole_orders")))
    total = members.agg(F.sum(F.col("orders") / F.col("size"))).first()[0]
    if total is None:
        return counts.select("*", F.lit(0.0).alias("culpability"), F.lit(0.0).alias("expected_leaks"))
    orders = round(total)  # every set adds its orders once, in as many parts as it has apps
    shares = counts.select("appkey", (F.lit(1.0) / counts.count()).alias("share"))
    while True:
        # Hot apps call a large part of the sets, but each set has few apps: the sum is taken over sets.
        summed = members.join(shares, "appkey").withColumn("together", F.sum("share").over(Window.partitionBy("set")))
        pulls = summed.groupBy("appkey", "share").agg((F.sum(F.col("orders") / F.col("together")) / orders).alias("pull"))
        state = cut_lineage(pulls)
        if state.agg(F.max("pull")).first()[0] <= 1 + tolerance:
            leaks = (F.col("share") * F.col("pull") * orders).alias("expected_leaks")
            return counts.join(state, "appkey").select("appkey", "case_orders", "sole_orders", F.col("share").alias("culpability"), leaks)
        shares = state.select("appkey", (F.col("share") * F.col("pull")).alias("share"))
