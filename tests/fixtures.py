"""Build small source tables for tests. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

from casewatch.sources.tables import SOURCE_SCHEMAS


def write_sources(spark, tables: dict[str, list[tuple]], folder: str | None = None) -> str:
    folder = folder or tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, rows in tables.items():
        df = spark.createDataFrame(rows, SOURCE_SCHEMAS[name])
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def ts(day: str, hh: int = 5, mm: int = 6) -> dt.datetime:
    """A time on a day whose minute differs from its month, to catch mm/MM mix-ups."""
    d = dt.datetime.strptime(day, "%Y%m%d")
    return d.replace(hour=hh, minute=mm)
