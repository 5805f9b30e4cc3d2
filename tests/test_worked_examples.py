"""Hand-derived results of each daily job on small made-up inputs."""

from pyspark.sql import functions as F

from casewatch.plans import alerts, attribution, devices, traffic
from tests.fixtures import ts, write_sources


def test_device_city_extract(spark, scratch):
    rows = [
        ("d1", "北京市", "20261010", "lbs"), ("d1", "北京市", "20261010", "lbs"), ("d1", "上海市", "20261010", "lbs"),
        ("d2", "Paris", "20261010", "lbs"), ("d3", "市", "20261010", "lbs"), ("d3", "", "20261010", "lbs"),
        ("d3", None, "20261010", "lbs"), ("", "北京市", "20261010", "lbs"), (None, "北京市", "20261010", "lbs"),
        ("d4", "北京市", "20261011", "lbs"), ("d4", "北京市", "20261010", "LBS"), (" ", "杭州市 ", "20261010", "lbs"),
    ]
    src = write_sources(spark, {"device_locations": rows})
    out_path = f"{scratch}/extract"
    df = devices.device_city_extract(spark, src, out_path=out_path)
    expected = {("d1", "北京"), ("d1", "上海"), ("d2", "Pari"), (" ", "杭州市")}
    assert {tuple(r) for r in df.collect()} == expected
    day_folder = f"{out_path}/event_product=lbs/event_day=20261010"
    lines = {tuple(r.value.split("\t")) for r in spark.read.text(day_folder).collect()}
    assert lines == expected
    devices.device_city_extract(spark, src, out_path=out_path)  # re-run replaces, never appends
    assert spark.read.text(day_folder).count() == 4


def _report_row(event_date, app, share, sellers, ds="20261010"):
    return (event_date, app, app.upper(), 1, 10, share, sellers, "01:00:00", "02:00:00", "03:00:00", ds)


def test_app_alert_report_rules_and_order(spark, scratch):
    base, nxt = "20261008", "20261009"
    table = [
        ("a", "20%", 10, "9%", 10), ("b", "1%", 100, "25%", 5), ("c", "15%", 10, "17.93%", 10),
        ("d", "15%", 10, "17.92%", 10), ("e", "5%", 10, "60%", 10), ("g", "30%", 200, "40%", 200),
        ("x", "50%", 500, "50%", 500),
    ]
    rows = []
    for app, s0, n0, s1, n1 in table:
        rows += [_report_row(base, app, s0, n0), _report_row(nxt, app, s1, n1)]
    rows.append(_report_row(nxt, "f", "60%", 500))
    src = write_sources(spark, {"app_case_report": rows})
    got = alerts.app_alert_report(spark, src, excluded=["x"], out_root=f"{scratch}/alerts").collect()
    assert [(r.event_date, r.appkey) for r in got] == [
        (nxt, "a"), (nxt, "g"), (nxt, "b"), (nxt, "c"), (base, "g"), (base, "a"), (base, "c"), (base, "b")]
    numeric = alerts.app_alert_report(spark, src, excluded=["x"], out_root=f"{scratch}/alerts", share_order="number")
    assert [(r.event_date, r.appkey) for r in numeric.collect()] == [
        (nxt, "g"), (nxt, "b"), (nxt, "c"), (nxt, "a"), (base, "g"), (base, "a"), (base, "c"), (base, "b")]
    flags = {(r.appkey, r.by_level, r.by_growth) for r in alerts.app_watchlist(spark, src).collect()}
    assert flags == {("a", True, False), ("b", True, False), ("c", False, True), ("g", True, True), ("x", True, False)}
    growth = {r.appkey: r.raise_ratio for r in alerts.app_growth_flags(spark, src).collect()}
    assert growth == {"c": 0.2, "g": 0.33}


def test_prior_and_posterior_staged_rounding(spark, scratch):
    s, nick = 7, "shop"
    hist = [("A", 1), ("A", 1), ("A", 2), ("A", 3), ("B", 3)]
    case = [("A", 4), ("B", 4), ("B", 5), ("C", 6)]
    rows = [(app, "t", s, nick, o, ts("20261005"), "20261005") for app, o in hist]
    rows += [(app, "t", s, nick, o, ts("20261008"), "20261008") for app, o in case]
    # A NULL seller never gets a posterior; a NULL app is a member and defaults to prior 1.
    rows += [("A", "t", None, None, 9, ts("20261008"), "20261008"), (None, "t", 8, "other", 10, ts("20261008"), "20261009")]
    src = write_sources(spark, {"case_calls": rows})
    prior = {r.appkey: r.app_prior_prob for r in
             attribution.seller_app_prior(spark, src, out_root=f"{scratch}/bayes").where(F.col("seller_id") == s).collect()}
    assert prior == {"A": 0.75, "B": 0.25}
    post = attribution.case_app_bayes_model(spark, src, out_root=f"{scratch}/bayes").collect()
    got = {(r.seller_id, r.appkey): (r.s_bayes_app_prob, r.s_bayes_prob, r.app_poster_prob) for r in post}
    assert got == {(7, "A"): (0.188, 0.563, 0.334), (7, "B"): (0.125, 0.563, 0.222), (7, "C"): (0.25, 0.563, 0.444),
                   (8, None): (1.0, 1.0, 1.0)}


def _events(ip, owners, day, start_id, order_type="order_id"):
    return [(start_id + i, ts(day), ip, o, 1000 + i, order_type, "IP", "PORTAL_WEB", "PORTAL_WEB_URL", day)
            for i, o in enumerate(owners)]


def test_ip_traffic_report(spark, scratch):
    today, yday = "20261010", "20261009"
    daily = [("ip1", "c1", 6000, 900, 0, "/u", today), ("ip2", "c2", 5000, 10, 0, "/u", today),
             ("ip3", "c3", 700, 20, 100, "/u", today), ("ip4", "c4", 60, 0, 0, "/u", today),
             ("ip5", "c5", 4999, 799, 99, "/u", today), ("ip6", "c6", 9000, 900, 0, "/u", today)]
    series = [("ip1", "20261004", "900"), ("ip1", "20261006", "4000"), ("ip1", today, "6000"), ("ip2", today, "5000"),
              ("ip3", "20261005", "800"), ("ip3", today, "700"), ("ip4", "20261007", "60"), ("ip4", today, "60"),
              ("ip5", "20261007", "10"), ("ip5", today, "4999"), ("ip6", "20261007", "10")]
    ev = []
    ev += _events("ip1", range(60), today, 0)
    ev += _events("ip3", [1, 2, None], today, 100) + _events("ip3", [1, 2], yday, 200)
    ev += _events("ip4", range(50), today, 300)
    ev += _events("ip5", range(49), today, 400)
    ev += _events("ip6", range(60), today, 500)
    src = write_sources(spark, {"ip_daily": daily, "ip_series": series, "order_events": ev})
    got = traffic.ip_traffic_report(spark, src, out_root=f"{scratch}/traffic").collect()
    assert [(r.src_ip, r.new_owner_cnt, r.new_owner_ratio, r.diff_order_cnt_uv, r.diff_ratio) for r in got] == [
        ("ip1", 60, "7%", 2000, "50%"), ("ip2", None, "MISS_OWNER_INFO", 5000, "+∞"),
        ("ip3", 0, "0%", -100, "-13%"), ("ip4", 50, "MISS_OWNER_INFO", 0, "0%")]
    assert all(r.event_date == 20261010 for r in got)
