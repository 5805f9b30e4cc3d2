"""A model that chooses the app at fault among the apps of a case.

An app's chance grows with two things: its share of the case's orders, and its
record, which is how often it was found at fault compared with the shares it
held. A conditional logit weighs their logarithms, so the chances within a case
add up to one. When learning from a case, its own finding is taken out of the
records; otherwise the model would learn to trust them too much.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewatch.sources.sinks import cut_lineage

#: Least probability that the quality measure grants the app at fault.
LEAST = 0.001


def _record(faults: Column, expected: Column) -> Column:
    """One fault as expected is added, so that an app without closed cases has a record of one."""
    return F.log((faults + 1) / (expected + 1))


@dataclass(frozen=True)
class FaultChoice:
    """Weights of the share and the record, and the records (appkey, faults, expected)."""

    weights: tuple[float, float]
    records: DataFrame

    @classmethod
    def fit(cls, closed: DataFrame, rounds: int = 25, penalty: float = 1.0) -> FaultChoice:
        """Learns from the apps of closed cases: (case_id, appkey, order_share, fault_app).

        Only cases whose app at fault is among their apps count. Without any, apps are ranked by their share alone.
        """
        hit = F.coalesce(F.col("appkey") == F.col("fault_app"), F.lit(False))
        rows = closed.withColumn("hit", hit.cast("double")).withColumn("hits", F.sum("hit").over(Window.partitionBy("case_id"))).where("hits = 1")
        rows = cut_lineage(rows.select("case_id", "appkey", "order_share", "hit"))
        records = cut_lineage(rows.groupBy("appkey").agg(F.sum("hit").alias("faults"), F.sum("order_share").alias("expected")))
        without_own = _record(F.col("faults") - F.col("hit"), F.col("expected") - F.col("order_share"))
        rows = cut_lineage(rows.join(records, "appkey").select("case_id", "hit", F.log("order_share").alias("x0"), without_own.alias("x1")))

        weights = np.array([1.0, 0.0])
        for _ in range(rounds):
            odds = F.exp(float(weights[0]) * F.col("x0") + float(weights[1]) * F.col("x1"))
            terms = {"z": odds, "m0": odds * F.col("x0"), "m1": odds * F.col("x1"), "s00": odds * F.col("x0") ** 2, "s01": odds * F.col("x0") * F.col("x1"),
                     "s11": odds * F.col("x1") ** 2, "y0": F.col("hit") * F.col("x0"), "y1": F.col("hit") * F.col("x1")}
            cases = rows.groupBy("case_id").agg(*[F.sum(t).alias(name) for name, t in terms.items()])
            mean = lambda name: F.col(name) / F.col("z")
            spread = lambda i, j: F.sum(mean(f"s{i}{j}") - mean(f"m{i}") * mean(f"m{j}"))
            g0, g1, h00, h01, h11 = cases.agg(F.sum(F.col("y0") - mean("m0")), F.sum(F.col("y1") - mean("m1")), spread(0, 0), spread(0, 1), spread(1, 1)).first()
            if g0 is None:
                break
            # The penalty pulls towards the plain order share.
            step = np.linalg.solve(np.array([[h00, h01], [h01, h11]]) + penalty * np.eye(2), np.array([g0, g1]) - penalty * (weights - [1.0, 0.0]))
            weights = weights + step
            if abs(step).max() < 1e-6:
                break
        return cls((float(weights[0]), float(weights[1])), records)

    def weights_row(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([self.weights], "share_weight double, record_weight double")

    def rank(self, cases: DataFrame) -> DataFrame:
        """The apps of ``cases`` (case_id, appkey, order_share) with fault_prob, which sums to 1 per case."""
        rows = cases.join(self.records, "appkey", "left").na.fill(0.0, ["faults", "expected"])
        value = self.weights[0] * F.log("order_share") + self.weights[1] * _record(F.col("faults"), F.col("expected"))
        case = Window.partitionBy("case_id")
        odds = rows.withColumn("value", value).withColumn("odds", F.exp(F.col("value") - F.max("value").over(case)))
        return odds.select("case_id", "appkey", "order_share", (F.col("odds") / F.sum("odds").over(case)).alias("fault_prob"))

    @staticmethod
    def quality(ranked: DataFrame) -> DataFrame:
        """Mean surprise at the app found at fault (fault_app), for the model and for the order share, over cases that left a choice."""
        case = Window.partitionBy("case_id")
        found = ranked.withColumn("apps", F.count("*").over(case)).where("apps > 1 and appkey = fault_app")
        surprise = lambda p: F.mean(-F.log(F.greatest(F.col(p), F.lit(LEAST))))
        return found.agg(F.count("*").alias("cases"), surprise("fault_prob").alias("model_surprise"), surprise("order_share").alias("share_surprise"))
