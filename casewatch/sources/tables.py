"""Readers for the monitoring source tables.

Every source is read with an explicit schema, so a partitioned layout
(``name.parquet/ds=20261010/...``) keeps ``ds`` as text instead of inferring
an integer, and a single Parquet file reads the same way. Filters on ``ds``
then become partition filters or row-group filters at the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CASE_CALLS = "case_calls"
APP_CASE_REPORT = "app_case_report"
IP_DAILY = "ip_daily"
IP_SERIES = "ip_series"
ORDER_EVENTS = "order_events"
DEVICE_LOCATIONS = "device_locations"
CASE_ORDERS = "case_orders"
CASE_FINDINGS = "case_findings"
DEVICE_FIXES = "device_fixes"


def _schema(fields: list[tuple[str, T.DataType, str]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True, {"comment": c}) for n, t, c in fields])


S, L, TS = T.StringType(), T.LongType(), T.TimestampNTZType()

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    CASE_CALLS: _schema([
        ("appkey", S, "app (API client) that called the order"),
        ("title", S, "the app's display name"),
        ("seller_id", L, "seller owning the order"),
        ("seller_nick", S, "seller's shop name"),
        ("order_id", L, "order involved in a security case"),
        ("gmt_create", TS, "when the order was created"),
        ("ds", S, "load day"),
    ]),
    APP_CASE_REPORT: _schema([
        ("event_date", S, "order day"),
        ("appkey", S, "app"),
        ("title", S, "app title"),
        ("appkey_total_order_day", L, "the app's case orders that day"),
        ("total_order_day", L, "all case orders that day"),
        ("caseo_ratio", S, "the app's share of case orders, as text"),
        ("total_seller_day", L, "sellers involved"),
        ("earliest_call_time", S, "earliest call time"),
        ("avg_call_time", S, "average call time"),
        ("median_call_time", S, "median call time"),
        ("ds", S, "snapshot day"),
    ]),
    IP_DAILY: _schema([
        ("src_ip", S, "address that pulled orders"),
        ("city", S, "city of the address"),
        ("order_id_cnt_uv", L, "orders pulled"),
        ("owner_id_cnt", L, "sellers covered"),
        ("diff_owner_cnt", L, "orders pulled under an ID other than the seller's"),
        ("max_order_url", S, "URL with the most order traffic"),
        ("ds", S, "day"),
    ]),
    IP_SERIES: _schema([
        ("src_ip", S, "address"),
        ("event_date", S, "day"),
        ("order_id_cnt_uv", S, "orders pulled, as text"),
    ]),
    ORDER_EVENTS: _schema([
        ("event_id", L, "event ID; copies share it"),
        ("event_time", TS, "event time"),
        ("dst_addr", S, "receiving address"),
        ("owner_id", L, "seller whose data was sent"),
        ("order_id", L, "order concerned"),
        ("type", S, "kind of data"),
        ("dest_type", S, "kind of address"),
        ("src_channel", S, "channel"),
        ("ext_type", S, "sub-channel"),
        ("ds", S, "load day"),
    ]),
    DEVICE_LOCATIONS: _schema([
        ("cuid", S, "device ID"),
        ("location_city", S, "city name"),
        ("event_day", S, "day"),
        ("event_product", S, "product that reported the fix"),
    ]),
    CASE_ORDERS: _schema([
        ("case_id", L, "investigated security case"),
        ("order_id", L, "order of the case"),
        ("ds", S, "day the order was added to the case"),
    ]),
    CASE_FINDINGS: _schema([
        ("case_id", L, "investigated security case"),
        ("appkey", S, "app found at fault, NULL if no app was"),
        ("ds", S, "day of the finding"),
    ]),
    DEVICE_FIXES: _schema([
        ("cuid", S, "device ID"),
        ("location_city", S, "city name"),
        ("fix_time", TS, "time of the fix"),
        ("event_product", S, "product that reported the fix"),
        ("event_day", S, "day of the fix"),
    ]),
}

# The day column of each source, for partition profiles and range filters.
SOURCE_DAY_COLUMN = {
    CASE_CALLS: "ds",
    APP_CASE_REPORT: "ds",
    IP_DAILY: "ds",
    IP_SERIES: "event_date",
    ORDER_EVENTS: "ds",
    DEVICE_LOCATIONS: "event_day",
}


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


#: Begins a source that is a catalog database instead of a folder: ``catalog:monitoring`` reads ``monitoring.case_calls`` and so on.
CATALOG = "catalog:"


def _typed(df: DataFrame, name: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SOURCE_SCHEMAS[name]])


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table under ``source_dir``, or of a catalog database, with its declared schema."""
    if name not in SOURCE_SCHEMAS:
        raise KeyError(f"unknown source table {name!r}")
    if source_dir.startswith(CATALOG):
        return _typed(spark.table(f"{source_dir.removeprefix(CATALOG)}.{name}"), name)
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(source_path(source_dir, name))


def catalog_of(spark: SparkSession, source_dir: str, database: str) -> str:
    """Gives the source tables of a folder names in a catalog database and returns it as a source."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in SOURCE_SCHEMAS:
        if path_exists(spark, source_path(source_dir, name)):
            spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT * FROM parquet.`{source_path(source_dir, name)}`")
    return CATALOG + database


def scan_partition(df: DataFrame, ds: str, column: str = "ds") -> DataFrame:
    """One daily partition, compared as text so the filter prunes partitions."""
    return df.where(F.col(column) == F.lit(ds))


def scan_day_product(df: DataFrame, day: str, product: str,
                     day_column: str = "event_day", product_column: str = "event_product") -> DataFrame:
    """One (day, product) slice, by exact text equality on both."""
    return df.where((F.col(day_column) == F.lit(day)) & (F.col(product_column) == F.lit(product)))


def scan_partition_range(df: DataFrame, start: str | None = None, end: str | None = None,
                         column: str = "ds") -> DataFrame:
    """Partitions from ``start`` and/or up to ``end``, both inclusive."""
    cond: Column = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(column) <= F.lit(end))
    return df.where(cond)


def filter_equalities(df: DataFrame, equalities: dict[str, str]) -> DataFrame:
    """Rows whose columns equal the given texts exactly (a conjunction)."""
    cond: Column = F.lit(True)
    for column, value in equalities.items():
        cond = cond & (F.col(column) == F.lit(value))
    return df.where(cond)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Hadoop can reach."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, none if it does not exist, on any file system Hadoop can reach."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []


def read_source_stream(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one source table as a stream of appended files.

    A table kept as a folder of Parquet files is streamed from that folder, partitioned
    by day or not; a table kept as one file is streamed from its parent folder with a file
    name filter, so new files of other tables are never picked up.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if source_dir.startswith(CATALOG):
        return _typed(reader.table(f"{source_dir.removeprefix(CATALOG)}.{name}"), name)
    path, reader = source_path(source_dir, name), reader.schema(SOURCE_SCHEMAS[name])
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir.rstrip("/"))
