"""A z-fast trie over conversations, to find the openings that they share.

Conversations are sequences of turns, and each prefix is named by a digest of
all its turns. The trie keeps only compacted nodes: prefixes at which
conversations end or part. A node's edge covers the depths (lo, hi] above it,
and the node is filed under its handle, the prefix at the depth of that range
that the highest power of two divides. A conversation finds where it leaves
the trie by fat binary search: it looks up one handle a step and halves the
range of depths in question, so a search takes as many joins as its length has
binary digits, not one a turn.

Conversations are inserted in batches. Copies count as one sequence; those that
leave an edge halfway cut it there, and only the turns below the exits are
compared among the batch to find where its own conversations part. ``nodes``
expands the edges to one row for each distinct prefix.

Turns are ordered by ``turn`` (NULL first), then role and text; a NULL role or
text is empty, and repeated rows are turns of their own. Rows without a
conv_id are left out. One conversation's turns must fit in memory, as digests.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewatch.llm.storage import written

#: Names the prefix without turns.
ROOT = ""
NODES = "extent string, handle string, lo int, hi int, path array<string>, chars array<long>"


def turn_lists(turns: DataFrame) -> DataFrame:
    """(conv_id, turns) from a table of turns (conv_id, turn, role, text): the ordered digests and lengths of each conversation's turns."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = turns.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"))
    digest = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    rows = rows.select("conv_id", F.row_number().over(order).alias("at"), digest.alias("digest"), F.length("text").cast("long").alias("chars"))
    lists = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("at", "digest", "chars"))).alias("turns"))
    return lists.select("conv_id", F.transform("turns", lambda t: F.struct(t["digest"].alias("digest"), t["chars"].alias("chars"))).alias("turns"))


def two_fattest(low: Column, high: Column) -> Column:
    """The number in (``low``, ``high``] that the highest power of two divides."""
    digits = F.length(F.bin(low.bitwiseXOR(high).cast("long"))) - 1
    return high.bitwiseAND(F.call_function("shiftleft", F.lit(-1), digits))


def _last(values: Column) -> Column:
    return F.get(values, F.size(values) - 1)


def _sequences(conversations: DataFrame) -> DataFrame:
    """(conv_id, extent, path, chars): the names of all prefixes of a conversation and their lengths in code points."""
    path = F.aggregate("turns", F.array().cast("array<string>"), lambda p, t: F.concat(
        p, F.array(F.substring(F.sha2(F.concat(F.coalesce(_last(p), F.lit(ROOT)), t["digest"]), 256), 1, 32))))
    chars = F.aggregate("turns", F.array().cast("array<long>"), lambda c, t: F.concat(c, F.array(F.coalesce(_last(c), F.lit(0)) + t["chars"])))
    rows = conversations.where("conv_id is not null").select("conv_id", path.alias("path"), chars.alias("chars"))
    return rows.withColumn("extent", F.coalesce(_last(F.col("path")), F.lit(ROOT)))


def _node(path: Column, chars: Column, lo: Column, hi: Column) -> list[Column]:
    """The columns of the node whose edge covers (lo, hi] of a path."""
    return [F.get(path, hi - 1).alias("extent"), F.get(path, two_fattest(lo, hi) - 1).alias("handle"), lo.alias("lo"), hi.alias("hi"),
            F.slice(path, F.lit(1), hi).alias("path"), F.slice(chars, F.lit(1), hi).alias("chars")]


@dataclass(frozen=True)
class PrefixTrie:
    """``compacted`` nodes without the root, and ``members``: the prefix (extent) at which each conversation ends."""

    compacted: DataFrame
    members: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession) -> PrefixTrie:
        return cls(spark.createDataFrame([], NODES), spark.createDataFrame([], "extent string, conv_id long"))

    def exits(self, sequences: DataFrame) -> DataFrame:
        """Adds to distinct ``sequences`` the depth ``shared`` up to which the trie holds them and the node ``edge`` on whose edge that is.

        ``edge`` is NULL for those that leave, or end, at a node.
        """
        longest = sequences.agg(F.max(F.size("path"))).first()[0] or 0
        found = sequences.withColumns({"a": F.lit(0), "b": F.size("path")})
        handles = self.compacted.select("handle", F.col("extent").alias("x"), F.col("lo").alias("x_lo"), F.col("hi").alias("x_hi"))
        a, b, searching = F.col("a"), F.col("b"), F.col("a") < F.col("b")
        for _ in range(longest.bit_length()):
            # Finished searches look up their own name, which spreads them; the result is not used.
            asked = found.withColumn("probe", F.when(searching, F.get("path", two_fattest(a, b) - 1)).otherwise(F.col("extent")))
            hit = searching & F.col("handle").isNotNull()
            whole = hit & F.coalesce(F.get("path", F.col("x_hi") - 1) == F.col("x"), F.lit(False))
            found = asked.join(handles, F.col("probe") == F.col("handle"), "left").select(
                "extent", "path", "chars",
                F.when(whole, F.col("x_hi")).when(hit, F.col("x_lo")).otherwise(a).alias("a"),
                F.when(whole, b).when(hit, F.col("x_lo")).when(searching, two_fattest(a, b) - 1).otherwise(b).alias("b"))
        below = self.compacted.select(F.get("path", F.col("lo")).alias("head"), F.col("extent").alias("x"), F.col("hi").alias("x_hi"), F.col("path").alias("x_path"))
        on = F.coalesce(F.get("path", a), F.concat("extent", F.lit("."))) == F.col("head")
        same = F.size(F.filter("path", lambda p, i: F.coalesce(p == F.get("x_path", i), F.lit(False))))
        shared = F.when(F.col("x").isNotNull(), same).otherwise(a)
        return found.join(below, on, "left").select("extent", "path", "chars", shared.alias("shared"), F.when(shared < F.col("x_hi"), F.col("x")).alias("edge"))

    def insert(self, conversations: DataFrame) -> PrefixTrie:
        """The trie with a batch of ``conversations`` (conv_id, turns) as ``turn_lists`` gives them; turns may be an empty array."""
        batch = written(_sequences(conversations), "conversations")
        members = self.members.unionByName(batch.select("extent", F.col("conv_id").cast("long")))
        distinct = batch.where(F.size("path") > 0).groupBy("extent").agg(F.any_value("path").alias("path"), F.any_value("chars").alias("chars"))
        left = written(self.exits(distinct), "exits")

        cuts = left.where("edge is not null").groupBy(F.col("edge").alias("extent")).agg(F.array_sort(F.collect_set("shared")).alias("cuts"))
        ends = F.concat(F.coalesce("cuts", F.array().cast("array<int>")), F.array("hi"))
        cut = self.compacted.join(cuts, "extent", "left").select("path", "chars", F.col("lo").alias("top"), ends.alias("ends"))
        cut = cut.select("path", "chars", "top", "ends", F.posexplode("ends").alias("at", "end"))
        kept = cut.select(*_node(F.col("path"), F.col("chars"), F.coalesce(F.get("ends", F.col("at") - 1), "top"), F.col("end")))

        # Below its exit, a prefix is a node if a conversation ends there or its conversations go on differently.
        fresh = left.where(F.size("path") > F.col("shared"))
        steps = fresh.select("extent", "path", "shared", F.posexplode(F.slice("path", F.col("shared") + 1, F.size("path"))).alias("at", "prefix"))
        steps = steps.withColumn("depth", F.col("shared") + F.col("at") + 1).select("extent", "prefix", "depth", F.get("path", F.col("depth")).alias("next"))
        parting = steps.groupBy("prefix").agg(F.min("extent").alias("owner"), F.min("next").alias("least"), F.max("next").alias("most"), F.bool_or(F.col("next").isNull()).alias("ends"))
        parting = parting.where("ends or least != most").select("prefix", "owner")
        found = steps.join(parting, "prefix").groupBy("extent").agg(
            F.array_sort(F.collect_list(F.struct("depth", (F.col("owner") == F.col("extent")).alias("own")))).alias("found"))
        new = fresh.join(found, "extent").select("path", "chars", "shared", "found", F.posexplode("found").alias("at", "node")).where("node.own")
        new = new.select(*_node(F.col("path"), F.col("chars"), F.coalesce(F.get("found", F.col("at") - 1)["depth"], "shared"), F.col("node.depth")))
        return PrefixTrie(written(kept.unionByName(new), "trie-nodes"), members)

    def nodes(self) -> DataFrame:
        """One row per distinct prefix of the conversations, the one without turns included.

        Columns: prefix (its name), conv_id (its smallest member), depth,
        parent_conv_id, n_convs (members), n_children, n_leaves (childless
        prefixes below or at it), saved_tokens (code points that its members
        and those below need not store again). An empty trie has no rows.
        """
        spark = self.compacted.sparkSession
        root = spark.createDataFrame([(ROOT, ROOT, 0, 0, [], [])], NODES)
        ending = self.members.groupBy("extent").agg(F.count("*").alias("n"), F.min("conv_id").alias("first"))
        parents = self.compacted.select(F.coalesce(F.get("path", F.col("lo") - 1), F.lit(ROOT)).alias("extent")).distinct().withColumn("leaf", F.lit(0))
        rows = self.compacted.unionByName(root).join(ending, "extent", "left").join(parents, "extent", "left")

        # A node adds its own conversations to every prefix above, and each turn of its edge once.
        chars = lambda depth: F.coalesce(F.get("chars", depth - 1), F.lit(0))
        n, above, bottom = F.coalesce("n", F.lit(0)), F.greatest(F.col("depth") - 1, F.lit(0)), chars(F.col("hi"))
        rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.col("hi"))).alias("depth")).select(
            F.coalesce(F.get("path", F.col("depth") - 1), F.lit(ROOT)).alias("prefix"), "depth", "first", n.alias("n"),
            F.when(F.col("depth") > 0, F.coalesce(F.get("path", F.col("depth") - 2), F.lit(ROOT))).alias("parent"),
            F.coalesce("leaf", F.lit(1)).alias("leaf"), (n * (bottom - chars(above)) - (bottom - chars(F.greatest("lo", above)))).alias("saved"))
        found = written(rows.groupBy("prefix", "depth", "parent").agg(
            F.min("first").alias("conv_id"), F.sum("n").alias("n_convs"), F.sum("leaf").cast("long").alias("n_leaves"), F.sum("saved").alias("saved_tokens")), "prefixes")
        children = found.groupBy(F.col("parent").alias("prefix")).agg(F.count("*").alias("n_children"))
        up = found.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
        return found.where("n_convs > 0").join(children, "prefix", "left").join(up, "parent", "left").select(
            "prefix", "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens")
