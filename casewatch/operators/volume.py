"""Daily volumes that an address should exceed on one day in twenty.

The limit is the address's usual volume, which is the mean logarithm of its
last weeks, moved up by a margin. Margins are learned from all addresses, apart
by how many days are known of one: the less is known, the more room it needs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Part of the days that stay within the limit.
WITHIN = 0.95
#: Margin while nothing has been learned: one and a half times the usual volume.
UNLEARNED = math.log(1.5)


def with_history(volumes: DataFrame, memory_days: int = 28, peak_days: int = 7) -> DataFrame:
    """Adds to (src_ip, event_date, orders) what the days before it tell: usual (a logarithm, 0 if unknown), known (about log2 of the known days) and peak."""
    rows = volumes.withColumn("day", F.unix_date(F.to_date("event_date", "yyyyMMdd"))).withColumn("size", F.log1p("orders"))
    before = lambda days: Window.partitionBy("src_ip").orderBy("day").rangeBetween(-days, -1)
    known = F.floor(F.log2(F.count("size").over(before(memory_days)) + F.lit(1))).cast("int")
    return rows.select("src_ip", "event_date", "orders", "size", F.coalesce(F.mean("size").over(before(memory_days)), F.lit(0.0)).alias("usual"),
                       known.alias("known"), F.max("orders").over(before(peak_days)).alias("peak"))


@dataclass(frozen=True)
class VolumeLimits:
    """Margins (known, margin, days): what to add to the usual logarithm, and from how many days that was learned."""

    margins: DataFrame

    @classmethod
    def fit(cls, history: DataFrame) -> VolumeLimits:
        margin = F.percentile_approx(F.col("size") - F.col("usual"), WITHIN, 10000)
        return cls(history.groupBy("known").agg(margin.alias("margin"), F.count("*").alias("days")))

    def judge(self, history: DataFrame) -> DataFrame:
        """Adds upper_limit and is_surge. A number of known days never seen in learning gets the widest margin."""
        widest = self.margins.agg(F.max("margin")).first()[0]
        rows = history.join(self.margins.select("known", "margin"), "known", "left")
        margin = F.coalesce("margin", F.lit(UNLEARNED if widest is None else widest))
        rows = rows.withColumn("upper_limit", F.greatest(F.expm1(F.col("usual") + margin), F.lit(0.0)))
        return rows.withColumn("is_surge", F.col("orders") > F.col("upper_limit")).drop("margin")

    @staticmethod
    def quality(judged: DataFrame) -> DataFrame:
        """Part of surges and mean loss, against one and a half times the peak of the week before as the limit."""
        def loss(limit):
            error = F.col("size") - F.log1p(limit)
            return F.mean(F.when(error > 0, WITHIN * error).otherwise((WITHIN - 1) * error))
        return judged.where("peak > 0").agg(F.count("*").alias("days"), F.mean(F.col("is_surge").cast("double")).alias("surge_rate"),
                                            loss(F.col("upper_limit")).alias("model_loss"), loss(1.5 * F.col("peak")).alias("peak_loss"))
