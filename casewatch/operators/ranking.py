"""Ranking within groups without putting a whole group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, group: Sequence[str], value: str, k: int, rank_col: str,
                    salt_buckets: int = 64, salt_key: Sequence[str] = ()) -> DataFrame:
    """Rows whose rank within ``group`` is ≤ ``k``, where rank = 1 + rows with a
    strictly larger ``value`` (SQL ``rank()`` descending); ties at the boundary stay.

    A plain window would sort each whole group in one task, and a day's group
    can hold every address. Here each group is first split into
    ``salt_buckets`` sub-groups (by a hash of ``salt_key``) and only each
    sub-group's own top k with ties survive. Every row of the true top k
    survives its sub-group, and so does every row strictly above it, so the
    second window over the survivors gives the exact rank. NULL values are
    never ranked.
    """
    keyed = df.where(F.col(value).isNotNull())
    salt_cols = [F.col(c) for c in (salt_key or df.columns)]
    salted = keyed.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salt_buckets)))
    local = Window.partitionBy(*group, "_salt").orderBy(F.col(value).desc())
    survivors = salted.withColumn("_local", F.rank().over(local)).where(F.col("_local") <= k).drop("_local", "_salt")
    final = Window.partitionBy(*group).orderBy(F.col(value).desc())
    ranked = survivors.withColumn(rank_col, F.rank().over(final).cast("int"))
    return ranked.where(F.col(rank_col) <= k)
