"""Backfills equal the single-day jobs of each day they cover."""

from pyspark.sql import functions as F

from casewatch.functions.columns import shift_day
from casewatch.operators import attribution as attr
from casewatch.plans import alerts, attribution, traffic
from casewatch.plans.context import JobContext
from casewatch.sources.tables import read_source


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_attribution_backfill_equals_daily_runs(spark, sf001, scratch):
    out = attribution.case_app_bayes_model_range(spark, sf001, first="20261003", last="20261011",
                                                 out_root=f"{scratch}/bayes_range")
    calls = read_source(spark, sf001, "case_calls")
    for b in ["20261003", "20261008", "20261011"]:
        prior = attr.seller_app_prior(calls, shift_day(b, -3), shift_day(b, -1))
        single = attr.seller_app_posterior(calls, prior, shift_day(b, -2))
        assert _same(out.where(F.col("ds") == b).drop("ds"), single), b
        stored_prior = JobContext(spark, sf001, f"{scratch}/bayes_range").store.read_partition(
            attribution.PRIOR_TABLE, attribution.schemas.SELLER_APP_PRIOR, b).drop("ds")
        assert _same(stored_prior, prior), b


def test_alert_backfill_equals_daily_runs(spark, sf001, scratch):
    out = alerts.app_alert_report_range(spark, sf001, first="20260920", last="20260926", out_root=f"{scratch}/al_range")
    for b in ["20260920", "20260923", "20260926"]:
        single = alerts.app_alert_report(spark, sf001, bizdate=b, out_root=f"{scratch}/al_single")
        assert _same(out.where(F.col("ds") == b).drop("ds"), single), b


def test_traffic_backfill_equals_daily_runs(spark, sf001, scratch):
    mins = {"order_id_cnt_uv": 50, "owner_id_cnt": 5, "diff_owner_cnt": 5, "new_owner_cnt": 3}
    ctx = JobContext(spark, sf001)
    days = ["20261001", "20261002", "20261003", "20261004"]
    many = traffic.report_rows(ctx, days, 7, minimums=mins)
    assert many.count() > 0
    for b in days:
        one = traffic.report_rows(ctx, [b], None, date_start=shift_day(b, -7), minimums=mins)
        assert _same(many.where(F.col("ds") == b), one), b
