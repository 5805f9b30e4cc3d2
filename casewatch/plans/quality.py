"""Data-quality jobs: quarantine bad source rows and profile daily loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.plans.context import JobContext
from casewatch.sources.tables import SOURCE_DAY_COLUMN, read_source


def write_split(ctx: JobContext, checked: DataFrame, name: str) -> DataFrame:
    """Write clean rows (``reason`` NULL) and quarantined rows to separate folders in one pass.

    They are ``quarantined=false`` and ``quarantined=true`` below
    ``<name>_checked``. Both are replaced as a whole, since the check covers
    every row. Returns the quarantined rows as read back.
    """
    path = ctx.store.location(f"{name}_checked")
    split = checked.withColumn("quarantined", F.col("reason").isNotNull())
    split.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("quarantined").parquet(path)
    return ctx.spark.read.schema(split.schema).parquet(path).where("quarantined").drop("quarantined")


def source_partition_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per day for each of the six source tables, to spot missing or short loads.

    Each table is counted by its own day column (a partial count per task,
    then one small shuffle), and the six counts are stacked.
    """
    parts = []
    for name, day_col in SOURCE_DAY_COLUMN.items():
        t = read_source(spark, source_dir, name)
        parts.append(t.groupBy(F.col(day_col).alias("day")).agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "day", "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
