"""Pairs of keys whose sets of items overlap, without comparing all keys that share a common item.

Two keys match if they have at least ``min_shared`` items in common, and these
are at least a given part of the smaller set. Most items belong to few keys:
there each pair of keys is counted, which settles nearly all pairs without
looking at their items again.

Items that many keys have would give too many pairs. They are ranked from rare
to common. A smaller set of n items that needs t of them in another must share
one of its n - t + 1 rarest, and that one is not among the other's
``min_shared`` - 1 most common. So an item that nearly every key has leads to
candidates only for keys whose other items are just as common.

Keys that do overlap a lot still meet at many such items. Each item therefore
first proposes only its largest key to all others; once the groups of these
matches are known, only keys of different groups are compared at an item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewatch.operators.graph import connected_groups
from casewatch.sources.sinks import cut_lineage

#: Items of at most so many keys are counted for each pair of their keys; a row of theirs then makes at most half as many pairs.
FEW_KEYS = 32


def needed(size: Column, min_shared: int, tenths: int) -> Column:
    """How many items a set of ``size`` must share at least: ``tenths`` in ten, rounded up, and ``min_shared``."""
    return F.greatest(F.lit(min_shared), F.ceil(size * tenths / 10))


def counted_pairs(rows: DataFrame, min_shared: int, tenths: int) -> DataFrame:
    """Pairs that items of few keys settle or leave open: (small, large, size, sure), from (key, item, keys).

    A pair is ``sure`` if these items alone are enough. It is left out if even
    all items of many keys that the two could share would not make it a match.
    """
    few = rows.where(F.col("keys").between(2, FEW_KEYS)).select("key", "item")
    pairs = few.withColumnRenamed("key", "a").join(few.withColumnRenamed("key", "b"), "item").where("a < b").groupBy("a", "b").agg(F.count("*").alias("shared"))
    sizes = rows.groupBy("key").agg(F.count("*").alias("size"), F.count_if(F.col("keys") > FEW_KEYS).alias("common")).where(F.col("size") >= min_shared)
    for c in "ab":
        pairs = pairs.join(sizes.select(F.col("key").alias(c), F.struct("size", "key").alias(f"order_{c}"), F.col("common").alias(f"common_{c}")), c)
    small, large = F.least("order_a", "order_b"), F.greatest("order_a", "order_b")
    pairs = pairs.select(small.key.alias("small"), large.key.alias("large"), small.size.alias("size"), "shared", F.least("common_a", "common_b").alias("common"))
    need = needed(F.col("size"), min_shared, tenths)
    return pairs.where(F.col("shared") + F.col("common") >= need).select("small", "large", "size", (F.col("shared") >= need).alias("sure"))


def ranked_items(rows: DataFrame, min_shared: int, tenths: int) -> DataFrame:
    """Items of many keys that can lead to a match: (key, item, size, searched, offered), from (key, item, keys).

    ``searched`` marks the rarest items of a key as the smaller set, ``offered``
    those as the larger one. Keys are cut at whole counts of how common an item
    is, which needs no ranking of a busy key's items in one task.
    """
    steps = rows.groupBy("key", "keys").agg(F.count("*").alias("n"))
    by_key = Window.partitionBy("key")
    steps = steps.select("key", "keys", F.sum("n").over(by_key).alias("size"),
                         F.coalesce(F.sum("n").over(by_key.orderBy("keys").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("rarer"))
    steps = steps.where(F.col("size") >= min_shared).withColumns({
        "searched": F.col("rarer") <= F.col("size") - needed(F.col("size"), min_shared, tenths), "offered": F.col("rarer") <= F.col("size") - min_shared})
    many = F.col("keys") > FEW_KEYS
    return rows.where(many).join(steps.where(many & F.col("offered")), ["key", "keys"]).select("key", "item", "size", "searched")


def overlapping(pairs: DataFrame, items: DataFrame, min_shared: int, tenths: int) -> DataFrame:
    """Those of distinct ``pairs`` (small, large, size) whose items overlap enough, counted exactly."""
    small = pairs.join(items.select(F.col("key").alias("small"), "item"), "small")
    shared = small.join(items.select(F.col("key").alias("large"), "item"), ["large", "item"]).groupBy("small", "large", "size").agg(F.count("*").alias("shared"))
    return shared.where(F.col("shared") >= needed(F.col("size"), min_shared, tenths)).select(F.col("small").alias("a"), F.col("large").alias("b"))


def overlap_groups(items: DataFrame, min_shared: int = 5, tenths: int = 3) -> DataFrame:
    """(node, group) of keys that matches connect, from distinct ``items`` (key: text, item); keys without a match are left out."""
    rows = cut_lineage(items.join(items.groupBy("item").agg(F.count("*").alias("keys")), "item"))
    counted = cut_lineage(counted_pairs(rows, min_shared, tenths))
    if rows.where(F.col("keys") > FEW_KEYS).isEmpty():  # the counts settled every pair
        return connected_groups(counted.select(F.col("small").alias("a"), F.col("large").alias("b")))
    ranked = cut_lineage(ranked_items(rows, min_shared, tenths))
    order = F.struct("size", "key")

    def matches(pairs: DataFrame) -> DataFrame:
        return overlapping(pairs.distinct(), items, min_shared, tenths)

    largest = ranked.groupBy("item").agg(F.max(order).alias("top"))
    first = ranked.where("searched").join(largest, "item").where(F.col("key") != F.col("top.key"))
    found = matches(first.select(F.col("key").alias("small"), F.col("top.key").alias("large"), "size"))
    found = cut_lineage(found.union(counted.where("sure").select("small", "large")))
    groups = connected_groups(found).withColumnRenamed("node", "key")

    rows = ranked.join(groups, "key", "left").withColumn("group", F.coalesce("group", "key"))
    # At each item the keys outside its largest group meet all others; the largest group's own keys never meet.
    sizes = rows.groupBy("item", "group").agg(F.count("*").alias("n"))
    main = sizes.groupBy("item").agg(F.max_by("group", F.struct("n", "group")).alias("main"), F.count("*").alias("groups")).where("groups > 1")
    rows = cut_lineage(rows.join(main, "item"))
    outside, other = rows.where("group != main").alias("x"), rows.alias("y")
    met = outside.join(other, F.col("x.item") == F.col("y.item")).where("x.group != y.group")
    smaller = F.struct("x.size", "x.key") < F.struct("y.size", "y.key")
    met = met.where(F.when(smaller, F.col("x.searched")).otherwise(F.col("y.searched")))
    pick = lambda c, small: F.when(smaller == small, F.col(f"x.{c}")).otherwise(F.col(f"y.{c}"))
    met = met.select(pick("key", F.lit(True)).alias("small"), pick("key", F.lit(False)).alias("large"), pick("size", F.lit(True)).alias("size"))
    # Pairs that the counts left open matter only between groups, too.
    unsure = counted.where("not sure")
    for c in ("small", "large"):
        unsure = unsure.join(groups.select(F.col("key").alias(c), F.col("group").alias(f"{c}_group")), c, "left")
    unsure = unsure.where(F.coalesce("small_group", "small") != F.coalesce("large_group", "large")).select("small", "large", "size")
    return connected_groups(cut_lineage(found.union(matches(met.union(unsure)))))
