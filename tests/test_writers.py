"""Partition writers: idempotent re-runs, other days untouched, empty days emptied, resumable backfills."""

import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from casewatch.sources.sinks import TableStore, backfill, write_days

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def _rows(store):
    return sorted(tuple(r) for r in store.read_table("t", SCHEMA).collect())


def test_overwrite_partition_replaces_only_its_day(spark):
    store = _store(spark)
    a = spark.createDataFrame([("x", 1), ("y", 2)], SCHEMA)
    store.overwrite_partition(a, "t", SCHEMA, "20261010")
    store.overwrite_partition(a, "t", SCHEMA, "20261011")
    store.overwrite_partition(a, "t", SCHEMA, "20261010")
    assert _rows(store) == [("x", 1, "20261010"), ("x", 1, "20261011"), ("y", 2, "20261010"), ("y", 2, "20261011")]
    store.overwrite_partition(a.where("false"), "t", SCHEMA, "20261010")
    assert _rows(store) == [("x", 1, "20261011"), ("y", 2, "20261011")]


def test_table_survives_a_new_store_over_the_same_root(spark):
    store = _store(spark)
    store.overwrite_partition(spark.createDataFrame([("x", 1)], SCHEMA), "t", SCHEMA, "20261010")
    again = TableStore(spark, store.root, database=store.database + "_again")
    assert again.partitions("t", SCHEMA) == {"20261010"}
    assert again.read_table("t", SCHEMA).count() == 1


def test_write_days_keeps_other_days_and_clears_listed_empty_days(spark):
    store = _store(spark)
    first = spark.createDataFrame([("x", 1, "20261001"), ("y", 2, "20261002"), ("z", 3, "20261003")], "k string, v long, ds string")
    write_days(store, first, "t", SCHEMA, ["20261001", "20261002", "20261003"])
    second = spark.createDataFrame([("w", 9, "20261002")], "k string, v long, ds string")
    write_days(store, second, "t", SCHEMA, ["20261002", "20261003"])
    assert _rows(store) == [("w", 9, "20261002"), ("x", 1, "20261001")]


def test_backfill_resumes_and_redoes_nothing(spark):
    store = _store(spark)
    calls = []

    def compute(chunk):
        calls.append(list(chunk))
        return spark.createDataFrame([(d, 1, d) for d in chunk], "k string, v long, ds string")

    days = ["20261001", "20261002", "20261003", "20261004", "20261005"]
    backfill(store, "t", SCHEMA, days[:3], compute, chunk_days=2, run_id="a")
    assert calls == [["20261001", "20261002"], ["20261003"]]
    backfill(store, "t", SCHEMA, days, compute, chunk_days=2, run_id="a")
    assert calls[2:] == [["20261004", "20261005"]]
    assert store.read_table("t", SCHEMA).select("ds").distinct().count() == 5
    assert store.read_table("t", SCHEMA).where(F.col("ds") == "20261003").count() == 1


def test_per_day_text_export_keeps_other_days(spark, scratch):
    from casewatch.plans import devices
    from tests.fixtures import write_sources

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/extract"
    day1 = write_sources(spark, {"device_locations": [("a", "北京市", "20261001", "lbs")]})
    devices.device_city_extract_all_days(spark, day1, out_path=out)
    day2 = write_sources(spark, {"device_locations": [("b", "上海市", "20261002", "lbs")]})
    devices.device_city_extract_all_days(spark, day2, out_path=out)
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines == ["a\t北京", "b\t上海"]


def test_daily_rebuild_of_one_load_day_leaves_the_others(spark, sf001):
    from casewatch.plans import traffic

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    full = traffic.order_events_dedup(spark, sf001, out_root=out)
    before = {r.ds: r["count"] for r in full.groupBy("ds").count().collect()}
    again = traffic.order_events_dedup(spark, sf001, out_root=out, days=["20261010"])
    after = {r.ds: r["count"] for r in again.groupBy("ds").count().collect()}
    assert after == before


def test_text_export_without_rows_leaves_no_old_lines(spark):
    from casewatch.plans import devices
    from tests.fixtures import write_sources

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    full = write_sources(spark, {"device_locations": [("a", "北京市", "20261001", "lbs"), ("b", "上海市", "20261002", "lbs")]})
    gone = write_sources(spark, {"device_locations": [(None, "北京市", "20261001", "lbs"), ("b", "上海市", "20261002", "lbs")]})
    for source in (full, gone):
        devices.device_city_extract_all_days(spark, source, out_path=f"{out}/all")
        devices.device_city_extract(spark, source, day="20261001", out_path=f"{out}/one")
    assert [r.value for r in spark.read.text(f"{out}/all").collect()] == ["b\t上海"]
    assert spark.read.text(f"{out}/one").count() == 0


def test_new_backfill_recomputes_its_days(spark):
    store = _store(spark)
    for value in (1, 2):
        backfill(store, "t", SCHEMA, ["20261001"], lambda chunk, v=value: spark.createDataFrame([("k", v, chunk[0])], "k string, v long, ds string"))
    assert [r.v for r in store.read_table("t", SCHEMA).collect()] == [2]
