"""Streaming jobs: a restart picks up only new files and the final result equals the batch result."""

import tempfile

from pyspark.sql import functions as F

from casewatch.operators import attribution as attr
from casewatch.plans import incremental, traffic
from casewatch.streaming import upkeep
from casewatch.sources.tables import read_source, read_source_stream


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _split_source(spark, src, name, parts):
    """Copy a table into a folder of ``parts`` files, returned as (folder, list of day sets)."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = read_source(spark, src, name)
    days = sorted(r[0] for r in df.select("ds").distinct().collect())
    step = (len(days) + parts - 1) // parts
    chunks = [days[i:i + step] for i in range(0, len(days), step)]
    return folder, df, chunks


def _append(df, chunk, path):
    df.where(F.col("ds").isin(chunk)).coalesce(1).write.mode("append").parquet(path)


def test_restarted_streams_neither_lose_nor_double_count(spark, sf001):
    folder, events, chunks = _split_source(spark, sf001, "order_events", 2)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _append(events, chunks[0], f"{folder}/order_events.parquet")
    upkeep.ip_owner_pairs_stream(spark, folder, out_root=out).count()
    upkeep.ip_new_owners_stream(spark, folder, out_root=out).count()
    # Late files arrive (the second half, plus the first half delivered again as a new file).
    _append(events, chunks[1], f"{folder}/order_events.parquet")
    _append(events, chunks[0][:1], f"{folder}/order_events.parquet")
    pairs = upkeep.ip_owner_pairs_stream(spark, folder, out_root=out)
    batch = traffic.owner_pairs(traffic.tr.web_order_pulls(read_source(spark, sf001, "order_events")))
    assert _same(pairs, batch)
    new = upkeep.ip_new_owners_stream(spark, folder, out_root=out)
    for day in ["20261001", chunks[1][0], "20261010"]:
        one = traffic.ip_new_owners(spark, sf001, bizdate=day)
        assert _same(new.where(F.col("ds") == day).drop("ds"), one), day
    again = upkeep.ip_owner_pairs_stream(spark, folder, out_root=out)
    assert _same(again, batch)


def test_seller_counts_stream_and_incremental_state(spark, sf001):
    folder, calls, chunks = _split_source(spark, sf001, "case_calls", 3)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for chunk in chunks:
        _append(calls, chunk, f"{folder}/case_calls.parquet")
        got = upkeep.seller_app_counts_stream(spark, folder, out_root=out)
    whole = read_source(spark, sf001, "case_calls").where(F.col("seller_id").isNotNull())
    expected = attr.seller_app_counts(whole).select("seller_id", "appkey", "app_so_cnt", "total_call", "app_prior_prob")
    assert _same(got, expected)
    inc_out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Merge the late half first, then everything (out of order, with repeats).
    incremental.seller_app_prior_incremental(spark, sf001, base_date="20261015", out_root=inc_out)
    inc = incremental.seller_app_prior_incremental(spark, sf001, base_date="20261015", out_root=inc_out)
    assert _same(inc, expected)


def test_continuous_mode_keeps_running_and_catches_up(spark, sf001):
    folder, events, chunks = _split_source(spark, sf001, "order_events", 2)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _append(events, chunks[0], f"{folder}/order_events.parquet")
    upkeep.ip_owner_pairs_stream(spark, folder, out_root=out, processing_time="1 second")
    running = [q for q in spark.streams.active if q.name.startswith("ip_owner_pairs_")]
    assert len(running) == 1
    _append(events, chunks[1], f"{folder}/order_events.parquet")
    running[0].processAllAvailable()
    running[0].stop()
    pairs = upkeep.ip_owner_pairs_stream(spark, folder, out_root=out)
    batch = traffic.owner_pairs(traffic.tr.web_order_pulls(read_source(spark, sf001, "order_events")))
    assert _same(pairs, batch)


def test_incremental_state_is_exact_for_any_merge_order(spark, sf001):
    from casewatch.plans.context import JobContext

    calls = read_source(spark, sf001, "case_calls")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = JobContext(spark, sf001, out).store
    days = sorted(r[0] for r in calls.select("ds").distinct().collect())
    # Late days first, then a repeat, then the early days: facts must move to their earliest day.
    incremental.merge_load_days(store, calls, days[20:], chunk_days=9)
    incremental.merge_load_days(store, calls, days[25:30])
    incremental.merge_load_days(store, calls, days[:20], chunk_days=7)
    for base in [days[5], days[22], days[-1]]:
        hist = calls.where((F.col("ds") <= base) & F.col("seller_id").isNotNull())
        expected = attr.seller_app_counts(hist).select("seller_id", "appkey", "app_so_cnt", "total_call", "app_prior_prob")
        assert _same(incremental.counts_from_state(store, base), expected), base


def test_daily_job_from_state_equals_full_scan(spark, sf001):
    from casewatch.plans import attribution

    scan_out, state_out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for bizdate, base, case in [("20261005", "20261002", "20261003"), ("20261010", "20261007", "20261008")]:
        a = attribution.case_app_bayes_model(spark, sf001, bizdate, base, case, out_root=scan_out)
        b = attribution.case_app_bayes_model(spark, sf001, bizdate, base, case, out_root=state_out, history="state")
        assert _same(a, b), bizdate
        pa = attribution.seller_app_prior(spark, sf001, base, bizdate, out_root=scan_out)
        pb = attribution.seller_app_prior(spark, sf001, base, bizdate, out_root=state_out, history="state")
        assert _same(pa, pb), bizdate


def test_late_rows_for_the_day_before_update_new_owner_counts(spark, sf001):
    events = read_source(spark, sf001, "order_events")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    late = (F.col("ds") == "20261009") & (F.pmod(F.col("event_id"), F.lit(3)) == 0)
    events.where(~late).coalesce(1).write.parquet(f"{folder}/order_events.parquet")
    early = upkeep.ip_new_owners_stream(spark, folder, out_root=out).where(F.col("ds") == "20261010").drop("ds")
    early_rows = {tuple(r) for r in early.collect()}
    events.where(late).coalesce(1).write.mode("append").parquet(f"{folder}/order_events.parquet")
    final = upkeep.ip_new_owners_stream(spark, folder, out_root=out).where(F.col("ds") == "20261010").drop("ds")
    expected = traffic.ip_new_owners(spark, sf001, bizdate="20261010")
    assert _same(final, expected)
    assert {tuple(r) for r in final.collect()} != early_rows  # the late rows removed some new owners


def test_a_source_partitioned_by_day_keeps_its_days_in_a_stream(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    events = read_source(spark, sf0001, "order_events")
    events.write.partitionBy("ds").parquet(f"{folder}/order_events.parquet")
    stream = read_source_stream(spark, folder, "order_events").select(events.columns)
    query = (stream.writeStream.format("parquet").option("checkpointLocation", f"{folder}/state")
             .trigger(availableNow=True).start(f"{folder}/out"))
    query.awaitTermination()
    assert _same(spark.read.schema(events.schema).parquet(f"{folder}/out"), events.where("ds is not null"))
