"""Shared set-up for the jobs: where the sources are and where outputs go."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from casewatch.sources.sinks import TableStore, default_output_root
from casewatch.sources.tables import read_source


@dataclass
class JobContext:
    """The session, the source folder and the output store of one run."""

    spark: SparkSession
    source_dir: str
    out_root: str | None = None
    _store: TableStore | None = field(default=None, repr=False)

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)

    @property
    def store(self) -> TableStore:
        if self._store is None:
            root = self.out_root or default_output_root(self.spark, self.source_dir)
            self._store = TableStore(self.spark, root)
        return self._store
