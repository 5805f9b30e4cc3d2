"""Output tables partitioned by day, and the text export.

A :class:`TableStore` is one namespace of output tables: a catalog database
whose tables are Parquet directories under one root path, each partitioned by
``ds``. Writes are static partition overwrites (``INSERT OVERWRITE ...
PARTITION (ds = 'day')``), so

* only the named day is replaced and every other day is left alone,
* an empty result empties that day (a day without alerts is normal), and
* re-running a day gives the same partition.

Backfills write many days at once with a dynamic partition overwrite, which
alone would leave a stale day in place when its new result is empty; they
therefore empty every listed day that got no rows explicitly.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casewatch.functions.columns import parse_day


def _sql_type(dt: T.DataType) -> str:
    return dt.simpleString()


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


#: Raised when stored state (incremental counts, streams, resumed runs) changes its layout or meaning.
STATE_VERSION = 3


def default_output_root(spark: SparkSession, source_dir: str) -> str:
    """Where jobs write when the caller names no output root.

    Under the session's warehouse directory, one folder per source location
    and state version, so outputs built from different inputs never
    overwrite one another, and no run goes on from state of another layout. Production runs pass ``out_root``.
    """
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{warehouse}/casewatch_{tag}_v{STATE_VERSION}"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir``; a session without one is refused
    rather than falling back to a machine-local folder.
    """
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return configured.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of ``df`` in the cluster's checkpoint folder.

    Used before a result is written over the files it was computed from. The
    folder comes from the session (``spark.checkpoint.dir``); there is no
    fallback to a machine-local folder.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def set_checkpoint_dir_if_unset(spark: SparkSession, folder: str) -> None:
    """Give a session a checkpoint folder only when it has none (tests, scripts)."""
    if not spark.sparkContext.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(folder)


class TableStore:
    """Output tables partitioned by ``ds`` under one root path."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or "casewatch_" + hashlib.sha1(self.root.encode()).hexdigest()[:12]
        self._ready: set[str] = set()

    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def ensure_table(self, name: str, schema: T.StructType) -> str:
        """Create the table partitioned by ``ds`` if missing, with column comments.

        Registering a table over files left by an earlier session recovers
        their partitions, so nothing written before is lost.
        """
        if name in self._ready:
            return self.qualified(name)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {_quote(self.root)}")
        exists = self.spark.catalog.tableExists(f"{self.database}.{name}")
        cols = ", ".join(
            f"`{f.name}` {_sql_type(f.dataType)}" + (f" COMMENT {_quote(f.metadata['comment'])}" if f.metadata.get("comment") else "")
            for f in schema.fields if f.name != "ds"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({cols}, `ds` string COMMENT 'day partition') "
            f"USING parquet PARTITIONED BY (ds) LOCATION {_quote(self.location(name))}"
        )
        if not exists:
            self._recover_partitions(name)
        self._ready.add(name)
        return self.qualified(name)

    def _recover_partitions(self, name: str) -> None:
        try:
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} RECOVER PARTITIONS")
        except Exception as err:  # a table whose folder is not written yet has nothing to recover
            if "does not exist" not in str(err) and "FileNotFound" not in str(err):
                raise

    def overwrite_partition(self, df: DataFrame, name: str, schema: T.StructType, ds: str) -> None:
        """Replace the rows of day ``ds`` with ``df``; other days stay as they are."""
        parse_day(ds)
        table = self.ensure_table(name, schema)
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields if f.name != "ds"]
        view = f"casewatch_out_{uuid.uuid4().hex}"
        df.select(*cols).createOrReplaceTempView(view)
        try:
            self.spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (ds = {_quote(ds)}) SELECT * FROM `{view}`")
        finally:
            self.spark.catalog.dropTempView(view)

    def read_table(self, name: str, schema: T.StructType) -> DataFrame:
        self.ensure_table(name, schema)
        self.spark.catalog.refreshTable(f"{self.database}.{name}")
        return self.spark.table(self.qualified(name))

    def read_partition(self, name: str, schema: T.StructType, ds: str) -> DataFrame:
        return self.read_table(name, schema).where(F.col("ds") == F.lit(ds))

    def partitions(self, name: str, schema: T.StructType) -> set[str]:
        """The days the table holds, from the catalog (no data is scanned)."""
        self.ensure_table(name, schema)
        rows = self.spark.sql(f"SHOW PARTITIONS {self.qualified(name)}").collect()
        return {r[0].split("=", 1)[1] for r in rows}


def write_days(store: TableStore, df: DataFrame, name: str, schema: T.StructType, days: list[str]) -> None:
    """Replace the partitions of ``days`` with the rows of ``df`` (which has ``ds``).

    One dynamic-overwrite write replaces every day that has rows; days of the
    list without rows are then emptied one by one, so a stale earlier result
    never survives. Days outside the list are never touched.
    """
    for d in days:
        parse_day(d)
    wanted = set(days)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields if f.name != "ds"]
    rows = df.where(F.col("ds").isin(sorted(wanted))).select(*cols, F.col("ds").cast("string").alias("ds"))
    written = _insert_days(store, rows, name, schema)
    empty = df.sparkSession.createDataFrame([], T.StructType([f for f in schema.fields if f.name != "ds"]))
    for d in sorted(wanted - written):
        store.overwrite_partition(empty, name, schema, d)


def done_days(store: TableStore, name: str) -> set[str]:
    """Days recorded as finished for output ``name``."""
    return store.partitions(f"{name}__done", _LOG_SCHEMA)


def mark_days_done(store: TableStore, name: str, days: list[str]) -> None:
    """Record ``days`` as finished for output ``name`` (a log table beside it)."""
    marks = df_of_days(store.spark, days).select(F.current_timestamp().alias("finished_at"), "ds")
    _insert_days(store, marks, f"{name}__done", _LOG_SCHEMA)


def backfill(store: TableStore, name: str, schema: T.StructType, days: list[str],
             compute: Callable[[list[str]], DataFrame], chunk_days: int = 7, run_id: str | None = None) -> None:
    """Write ``compute(chunk)`` for consecutive chunks of ``days``.

    Every listed day is computed anew and replaces what is stored. A caller
    that names its run with ``run_id`` can resume it: the finished days are
    recorded in a log table of that run, and a call with the same ``run_id``
    skips them.
    """
    log = f"{name}__{hashlib.sha1(run_id.encode()).hexdigest()[:12]}" if run_id else None
    done = done_days(store, log) if log else set()
    todo = [d for d in days if d not in done]
    for i in range(0, len(todo), chunk_days):
        chunk = todo[i:i + chunk_days]
        write_days(store, compute(chunk), name, schema, chunk)
        if log:
            mark_days_done(store, log, chunk)


def _insert_days(store: TableStore, rows: DataFrame, name: str, schema: T.StructType) -> set[str]:
    """Overwrite exactly the ``ds`` partitions present in ``rows`` (the last column).

    The rows are written to the table's folder with a dynamic partition
    overwrite set on this write alone, so partitions without rows are kept and
    no session setting is changed under concurrent jobs; the written days are
    then registered with the catalog. Returns the days written.
    """
    store.ensure_table(name, schema)
    # The write itself reports its days; each day's rows meet in a few tasks, so that it has few files.
    seen = Observation()
    (rows.hint("rebalance", "ds").observe(seen, F.collect_set("ds").alias("days"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ds").parquet(store.location(name)))
    days = sorted(seen.get["days"])
    if days:
        specs = " ".join(f"PARTITION (ds = {_quote(d)})" for d in days)
        store.spark.sql(f"ALTER TABLE {store.qualified(name)} ADD IF NOT EXISTS {specs}")
    store.spark.catalog.refreshTable(f"{store.database}.{name}")
    return set(days)


def df_of_days(spark: SparkSession, days: list[str]) -> DataFrame:
    """A one-column DataFrame (``ds``) of the given day keys."""
    return spark.createDataFrame([(d,) for d in days], "ds string")


_LOG_SCHEMA = T.StructType([T.StructField("finished_at", T.TimestampType(), True, {"comment": "when the day was written"})])


def export_text(df: DataFrame, path: str, partition_cols: list[str], sep: str = "\t", null_text: str = "") -> None:
    """Write rows as delimited text without a header, one folder per partition value under ``path``.

    Only the folders of the partition values being written are replaced
    (dynamic partition overwrite): earlier output of the same day is replaced,
    while other days, and ``path`` itself, stay as they are. The plain text
    writer is used because the CSV writer trims spaces and quotes fields; NULLs
    become ``null_text`` first, since ``concat_ws`` would silently skip them
    and shift the columns.
    """
    fields = [c for c in df.columns if c not in partition_cols]
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit(null_text)) for c in fields])
    (df.select(*partition_cols, line.alias("value"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).text(path))


def empty_text_partitions(df: DataFrame, path: str, partition_cols: list[str], covered: DataFrame) -> None:
    """Empties the exported partitions among ``covered`` that have no rows in ``df``.

    Writing no rows replaces no partition, so an export calls this afterwards
    with the partitions that it stands for.
    """
    spark = df.sparkSession
    stored = spark.read.option("basePath", path).text(path)
    if not set(partition_cols) <= set(stored.columns):  # nothing has been exported yet
        return
    stale = (stored.select(*[F.col(c).cast("string").alias(c) for c in partition_cols]).distinct()
             .join(covered.select(*partition_cols).distinct(), partition_cols, "left_semi")
             .join(df.select(*partition_cols).distinct(), partition_cols, "left_anti").collect())
    for row in stale:
        folder = "/".join(f"{c}={row[c]}" for c in partition_cols)
        spark.createDataFrame([], "value string").write.mode("overwrite").text(f"{path}/{folder}")


def read_text_export(spark: SparkSession, path: str, columns: list[str], sep: str = "\t") -> DataFrame:
    """Read back a text export as string columns."""
    parts = F.split(F.col("value"), sep, -1)
    return spark.read.text(path).select(*[parts.getItem(i).alias(c) for i, c in enumerate(columns)])
