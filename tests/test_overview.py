"""The rerun of all reports against single-day runs, and the digest of sellers against its parts."""

from collections import defaultdict

from pyspark.sql import functions as F

from casewatch.functions.columns import shift_day
from casewatch.plans import alerts, attribution, devices, traffic
from casewatch.plans.overview import risk_reports_rerun, seller_risk_digest
from casewatch.sources.tables import read_source


def test_rerun_accounts_for_each_day_like_single_runs(spark, sf0001, scratch):
    out = f"{scratch}/rerun"
    got = {(r.report, r.ds): (r.row_count, r.subjects) for r in risk_reports_rerun(spark, sf0001, "20261009", "20261010", out_root=out).collect()}
    assert len(got) == 10
    day, single = "20261010", {"out_root": f"{scratch}/single"}
    runs = {"app_alert_report": (alerts.app_alert_report(spark, sf0001, day, **single), "appkey"),
            "ip_traffic_report": (traffic.ip_traffic_report(spark, sf0001, day, shift_day(day, -7), **single), "src_ip"),
            "seller_app_posterior": (attribution.case_app_bayes_model(spark, sf0001, day, shift_day(day, -3), shift_day(day, -2), **single), "seller_id"),
            "seller_app_prior": (attribution.seller_app_prior(spark, sf0001, shift_day(day, -3), day, **single), "seller_id"),
            "device_city_extract": (devices.device_city_extract(spark, sf0001, day, out_path=f"{scratch}/cities"), "cuid")}
    for report, (rows, subject) in runs.items():
        assert got[report, day] == (rows.count(), rows.agg(F.count_distinct(subject)).first()[0]), report
    # Stricter settings empty a report; the other day keeps what is stored.
    strict = {"min_sellers": 10**9, "min_share": 1000, "floor": 1000}
    again = {(r.report, r.ds): r.row_count for r in risk_reports_rerun(spark, sf0001, day, day, out_root=out, **strict).collect()}
    assert again["app_alert_report", day] == 0 and len(again) == 5
    stored = spark.read.parquet(f"{out}/app_alerts_backfill").where("ds = 20261009").count()
    assert stored == got["app_alert_report", "20261009"][0]


def test_digest_joins_the_reports(spark, sf001, scratch):
    day, expected = "20261010", defaultdict(lambda: [set(), None, set(), set(), set()])
    for r in attribution.seller_top_suspect_app(spark, sf001).collect():
        row = expected[r.seller_id]
        row[0] |= {r.appkey} - {None}
        row[1] = max((p for p in (row[1], r.app_poster_prob) if p is not None), default=None)
    for r in alerts.flagged_app_sellers(spark, sf001).collect():
        expected[r.seller_id][2].add(r.appkey)
    reported = {r.src_ip for r in traffic.ip_traffic_report(spark, sf001, out_root=f"{scratch}/digest").collect()}
    events = traffic.tr.web_order_pulls(read_source(spark, sf001, "order_events")).where((F.col("ds") == day) & F.col("owner_id").isNotNull())
    for r in events.select("owner_id", "dst_addr", "order_id").distinct().collect():
        if r.dst_addr in reported:
            expected[r.owner_id][3].add(r.dst_addr)
            expected[r.owner_id][4] |= {r.order_id} - {None}
    got = seller_risk_digest(spark, sf001).collect()
    assert {r.seller_id: tuple(r)[1:] for r in got} == {s: (sorted(a), p, sorted(b), sorted(c), len(o)) for s, (a, p, b, c, o) in expected.items()}
    assert len(got) == len(expected) > 0
