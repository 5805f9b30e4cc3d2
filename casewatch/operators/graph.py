"""Groups of nodes that links connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.sources.sinks import cut_lineage


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, group) for every node of ``links`` (a, b: text); a group is named by its smallest node by code point.

    Each round hangs every node that is left under its smallest neighbour, if
    that is smaller, follows these pointers to their ends, and replaces the
    links by those between the ends. Links within a group vanish, so the rest
    shrinks fast. NULL ends link nothing.
    """
    links = links.where("a is not null and b is not null")
    groups = cut_lineage(links.select(F.explode(F.array("a", "b")).alias("node")).distinct().select("node", F.col("node").alias("group")))
    links = cut_lineage(links.where("a != b").select("a", "b").distinct())
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        up = cut_lineage(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("top")))
        while True:  # each step doubles the distance that a pointer spans
            above = up.select(F.col("node").alias("top"), F.col("top").alias("higher"))
            further = cut_lineage(up.join(above, "top").select("node", F.col("higher").alias("top"), (F.col("higher") != F.col("top")).alias("moved")))
            up = further.select("node", "top")
            if further.where("moved").isEmpty():
                break
        groups = groups.join(up.withColumnRenamed("node", "group"), "group", "left").select("node", F.coalesce("top", "group").alias("group"))
        ends = [up.select(F.col("node").alias(c), F.col("top").alias(f"top_{c}")) for c in "ab"]
        links = cut_lineage(links.join(ends[0], "a").join(ends[1], "b").where("top_a != top_b").select(F.col("top_a").alias("a"), F.col("top_b").alias("b")).distinct())
    return groups
