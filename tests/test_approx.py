"""Approximate distinct counts: the exact set of rows, every estimate within 5 % of the exact count."""

import pytest
from pyspark.sql import functions as F

from casewatch.functions.columns import day_key
from casewatch.plans import attribution, traffic
from casewatch.sources.tables import read_source


def _check(est, exact, keys, est_col):
    joined = est.join(exact, keys, "full_outer")
    assert joined.where(F.col(est_col).isNull() | F.col("exact").isNull()).count() == 0
    bad = joined.where(F.abs(F.col(est_col) - F.col("exact")) > F.col("exact") * 0.05)
    assert bad.count() == 0, bad.limit(5).collect()


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1", "odd"])
def test_app_seller_reach_within_five_percent(spark, data_root, sample):
    src = str(data_root / sample)
    calls = read_source(spark, src, "case_calls").where(F.col("appkey").isNotNull() & F.col("gmt_create").isNotNull())
    exact = calls.groupBy(day_key("gmt_create").alias("create_date"), "appkey").agg(
        F.count_distinct("seller_id").alias("exact"))
    _check(attribution.app_seller_reach_approx(spark, src), exact, ["create_date", "appkey"], "sellers_est")


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1", "odd"])
def test_ip_owner_reach_within_five_percent(spark, data_root, sample):
    src = str(data_root / sample)
    events = read_source(spark, src, "order_events").where(F.col("dst_addr").isNotNull())
    exact = events.groupBy("ds", "dst_addr").agg(F.count_distinct("owner_id").alias("exact"))
    _check(traffic.ip_owner_reach_approx(spark, src), exact, ["ds", "dst_addr"], "owners_est")
