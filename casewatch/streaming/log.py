"""What a stream has gathered so far, kept on disk instead of in streaming state."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from casewatch.sources.tables import path_exists, subfolders


class StreamLog:
    """Rows of all micro-batches, in a folder per part (such as a day) and batch.

    A batch only ever writes folders of its own name. One that runs again after
    a stop replaces what it wrote, and nothing is lost if it stops half-way,
    since no folder is rewritten from its own rows. ``fold`` removes what
    repeats between batches and has to give the same rows however often and in
    whatever order it is applied.

    A part with more than ``max_pieces`` batches is folded into one piece, so
    reads don't slow down with the number of batches. The pieces it stands for
    are no longer read; they stay on disk until a retention job takes them.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, part: str = "ds",
                 fold: Callable[[DataFrame], DataFrame] = DataFrame.distinct, max_pieces: int = 50):
        self.spark, self.folder, self.schema, self.part, self.fold, self.max_pieces = spark, folder, schema, part, fold, max_pieces

    def add(self, rows: DataFrame, batch_id: int) -> list[str]:
        """Logs the rows of a micro-batch and returns the parts that they belong to."""
        seen = Observation()
        rows = self.fold(rows).hint("rebalance", self.part).observe(seen, F.collect_set(self.part).alias("parts"))
        (rows.withColumn("piece", F.lit(f"batch-{batch_id}")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.part, "piece").parquet(self.folder))
        parts = sorted(seen.get["parts"])
        for part in parts:
            if len(self._pieces(part)) > self.max_pieces:
                self.read([part]).drop(self.part).write.mode("overwrite").parquet(f"{self._home(part)}/piece=upto-{batch_id}")
        return parts

    def read(self, parts: list[str] | None = None) -> DataFrame:
        """The rows of ``parts``, or of all parts, without repeats."""
        if parts is None:
            parts = [name.split("=", 1)[1] for name in subfolders(self.spark, self.folder) if name.startswith(f"{self.part}=")]
        paths = [f"{self._home(part)}/{piece}" for part in parts for piece in self._pieces(part)]
        schema = f"{self.schema}, {self.part} string"
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.fold(self.spark.read.schema(f"{schema}, piece string").option("basePath", self.folder).parquet(*paths).drop("piece"))

    def _home(self, part: str) -> str:
        return f"{self.folder}/{self.part}={part}"

    def _pieces(self, part: str) -> list[str]:
        """The newest complete folded piece and the batches after it."""
        numbers = {"batch": [], "upto": []}
        for name in subfolders(self.spark, self._home(part)):
            if name.startswith("piece="):
                kind, number = name.removeprefix("piece=").split("-")
                numbers[kind].append(int(number))
        complete = (n for n in sorted(numbers["upto"], reverse=True) if path_exists(self.spark, f"{self._home(part)}/piece=upto-{n}/_SUCCESS"))
        folded = next(complete, None)
        later = [f"piece=batch-{n}" for n in sorted(numbers["batch"]) if folded is None or n > folded]
        return later if folded is None else [f"piece=upto-{folded}", *later]
