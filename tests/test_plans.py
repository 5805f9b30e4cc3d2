"""Plan shape of the daily jobs: filters reach the scan, no Python, no cartesian product, no global limit."""

import pytest

from casewatch.operators import attribution as attr
from casewatch.operators import trends as tr
from casewatch.plans import alerts, devices, traffic
from casewatch.plans.context import JobContext
from casewatch.sources.tables import read_source


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def plans(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    calls = read_source(spark, sf001, "case_calls")
    ctx = JobContext(spark, sf001)
    prior = attr.seller_app_prior(calls, "20261007", "20261009")
    out = {
        "posterior": _plan(attr.seller_app_posterior(calls, prior, "20261008")),
        "traffic": _plan(traffic.report_rows(ctx, ["20261010"], None, "20261003")),
        "alerts": _plan(alerts.alert_rows(read_source(spark, sf001, "app_case_report"), ["20261010"])),
        "devices": _plan(devices.device_cities(read_source(spark, sf001, "device_locations"))),
    }
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    return out


@pytest.mark.parametrize("name", ["posterior", "traffic", "alerts", "devices"])
def test_no_python_no_cartesian_no_global_limit(plans, name):
    plan = plans[name]
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
                "GlobalLimit", "TakeOrderedAndProject"]:
        assert bad not in plan, (name, bad)


def test_day_filters_reach_the_scans(plans):
    assert "LessThanOrEqual(ds,20261007)" in plans["posterior"]
    assert "GreaterThanOrEqual(ds,20261008)" in plans["posterior"]
    assert "GreaterThanOrEqual(gmt_create," in plans["posterior"]
    assert "EqualTo(ds,20261010)" in plans["traffic"]
    assert "EqualTo(event_date,20261010)" in plans["traffic"]
    assert "EqualTo(ds,20261010)" in plans["alerts"]
    assert "EqualTo(event_product,lbs)" in plans["devices"]


def test_case_calls_scanned_twice_for_the_posterior(plans):
    assert plans["posterior"].count("FileScan parquet") == 2


def test_distinct_counts_shuffle_on_the_item_so_hot_keys_spread(plans):
    # The first exchange of a distinct count hashes group and item together,
    # so one seller or crawler with a third of the rows still spreads over tasks.
    assert "hashpartitioning(seller_id#" in plans["posterior"]
    assert any("hashpartitioning(" in line and "order_id" in line and "seller_id" in line
               for line in plans["posterior"].splitlines())
    assert any("hashpartitioning(" in line and "owner_id" in line and "dst_addr" in line
               for line in plans["traffic"].splitlines())


def test_backfill_shuffles_no_rows_per_run_day(spark, sf001):
    calls = read_source(spark, sf001, "case_calls")
    prior = attr.prior_by_run_day(calls, "20260910", "20261015")
    for df in (prior, attr.posterior_by_run_day(calls, prior, "20260910", "20261015")):
        exchanges = [line for line in _plan(df).splitlines() if "Exchange hashpartitioning(" in line]
        assert exchanges and not [line for line in exchanges if "(b#" in line or " b#" in line]


def test_backfill_sums_up_before_it_repeats_rows_per_run_day(spark, sf001):
    calls = read_source(spark, sf001, "case_calls")
    prior = attr.prior_by_run_day(calls, "20260910", "20261015")
    stored = spark.createDataFrame([], prior.schema)
    # Only the evidence, which changes with each day's prior, is summed up over the rows per run day.
    for df, most in ((prior, 0), (attr.posterior_by_run_day(calls, stored, "20260910", "20261015"), 1)):
        windows = [line for line in _plan(df).splitlines() if "Window [" in line]
        assert windows and len([line for line in windows if " b#" in line or "[b#" in line]) <= most


def test_new_members_read_the_pairs_once(spark, sf001):
    pairs = tr.daily_pairs(read_source(spark, sf001, "order_events"))
    assert _plan(tr.new_members(pairs)).count("FileScan") == 1
