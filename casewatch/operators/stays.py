"""Stays in places from single sightings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def city_stays(fixes: DataFrame) -> DataFrame:
    """The longest runs of fixes in one city: (cuid, city, arrived, last_seen, fixes, prev_city, is_current).

    ``fixes`` has one city per cuid and time. Runs are found within each day of
    a device first. Only a day's first and last run can go on in another day,
    so just these are put in order over all days, and a device that reports all
    the time is never sorted as a whole.
    """
    day = Window.partitionBy("cuid", "day").orderBy("time")
    rows = fixes.withColumn("day", F.to_date("time")).withColumn("before", F.lag("city").over(day))
    rows = rows.withColumn("run", F.count(F.when(F.col("before").isNull() | (F.col("before") != F.col("city")), 1)).over(day))
    runs = rows.groupBy("cuid", "day", "run", "city").agg(
        F.min("time").alias("arrived"), F.max("time").alias("last_seen"), F.count("*").alias("fixes"), F.min_by("before", "time").alias("prev_city"))
    runs = runs.withColumn("last_run", F.max("run").over(Window.partitionBy("cuid", "day")))
    edge = (F.col("run") == 1) | (F.col("run") == F.col("last_run"))
    inner = runs.where(~edge).withColumn("is_current", F.lit(False))

    device = Window.partitionBy("cuid").orderBy("arrived")
    edges = runs.where(edge).withColumns({"other_day": F.lag("day").over(device) != F.col("day"), "earlier": F.lag("city").over(device), "later": F.lead("city").over(device)})
    goes_on = F.coalesce(F.col("other_day") & (F.col("earlier") == F.col("city")), F.lit(False))
    edges = edges.withColumn("stay", F.count(F.when(~goes_on, 1)).over(device))
    joined = edges.groupBy("cuid", "stay", "city").agg(
        F.min_by(F.coalesce("prev_city", "earlier"), "arrived").alias("prev_city"), F.min("arrived").alias("arrived"), F.max("last_seen").alias("last_seen"),
        F.sum("fixes").alias("fixes"), F.bool_or(F.col("later").isNull()).alias("is_current"))
    columns = ["cuid", "city", "arrived", "last_seen", "fixes", "prev_city", "is_current"]
    return joined.select(columns).unionByName(inner.select(columns))
