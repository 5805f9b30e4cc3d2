"""Reading the corpus tables and keeping intermediate results in shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.sources.sinks import checkpoint_root


def corpus_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The table ``name`` below ``source_dir``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, what: str) -> DataFrame:
    """``df`` written once as Parquet and read back, which cuts its lineage.

    The files go below the shared folder that ``spark.checkpoint.dir`` names,
    so they outlive the executors that wrote them.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{what}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sampled(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` of ``rows``, or all if there are fewer; the same ones each time, as a hash of ``key`` decides.

    No task passes on more than its share, however many tasks there are.
    """
    share = most / max(rows.count(), most)
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) < int(share * (1 << 30))).limit(2 * most)

