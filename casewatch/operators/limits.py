"""When a count of distinct things reached a limit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def limits_reached(firsts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per ``keys`` whose rows reach ``limit``: their number (total) and the time of the row that reached it (reached_at).

    ``firsts`` has one row per key and counted thing, with the time it was
    first seen and the key's limit. Rows are counted by minute first, and only
    those of the minute in question by their exact time, so a busy key is never
    sorted as a whole.
    """
    rows = firsts.select(*keys, "limit", "time", F.date_trunc("minute", "time").alias("minute"))
    so_far = Window.partitionBy(*keys).orderBy("minute").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    minutes = rows.groupBy(*keys, "limit", "minute").agg(F.count("*").alias("n"))
    minutes = minutes.withColumns({"reached": F.sum("n").over(so_far), "total": F.sum("n").over(Window.partitionBy(*keys))})
    minutes = minutes.where((F.col("reached") >= F.col("limit")) & (F.col("reached") - F.col("n") < F.col("limit")))
    minutes = minutes.select(*keys, "minute", "total", (F.col("reached") - F.col("n")).alias("earlier"))
    times = rows.join(minutes, [*keys, "minute"]).groupBy(*keys, "limit", "total", "earlier", "time").agg(F.count("*").alias("n"))
    within = Window.partitionBy(*keys).orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    times = times.withColumn("reached", F.col("earlier") + F.sum("n").over(within)).where(F.col("reached") >= F.col("limit"))
    return times.groupBy(*keys, "total").agg(F.min("time").alias("reached_at"))
