"""Snapshots and the rule backtest against plain counts. All rows are made up."""

import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from casewatch.functions.columns import day_range, shift_day
from casewatch.operators import alerts as al
from casewatch.plans import alerts
from casewatch.plans.case_report import alert_rule_backtest, app_case_report_build
from casewatch.sources.tables import CATALOG, read_source
from tests.fixtures import ts, write_sources


def calls(rng, n, apps="ABC"):
    rows = []
    for _ in range(n):
        day = shift_day("20261001", rng.randint(0, 11))
        rows.append((rng.choice([*apps, None]), rng.choice(["t", "t", "u", None]), rng.choice([1, 2, 3, None]), "nick", rng.choice([None, *range(60)]),
                     rng.choice([ts(day)] * 9 + [None]), shift_day(day, rng.choice([0, 0, 1, 6]))))
    return rows + rows[:20]


def snapshots(rows, first, last):
    out = set()
    for b in day_range(first, last):
        orders, sellers, total = defaultdict(set), defaultdict(set), defaultdict(set)
        for app, title, seller, _, order, time, ds in rows:
            day = time and time.strftime("%Y%m%d")
            if order is not None and day and ds <= b and shift_day(b, -7) <= day < b:
                orders[day, app, title].add(order)
                total[day].add(order)
                sellers[day, app, title] |= {seller} - {None}
        for (day, app, title), own in orders.items():
            share = (Decimal(100 * len(own)) / len(total[day])).quantize(Decimal("0.01"), ROUND_HALF_UP)
            out.add((day, app, title, len(own), len(total[day]), f"{share}%", len(sellers[day, app, title]), None, None, None, b))
    return out


def test_snapshots_equal_a_plain_count_and_feed_the_alerts(spark, scratch):
    rows = calls(random.Random(1), 900)
    source = write_sources(spark, {"case_calls": rows})
    got = app_case_report_build(spark, source, "20261004", "20261014", out_root=f"{scratch}/built").collect()
    expected = snapshots(rows, "20261004", "20261014")
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    database = next(d.name for d in spark.catalog.listDatabases() if d.locationUri.endswith("/built"))
    report = alerts.app_alert_report(spark, CATALOG + database, "20261010", out_root=f"{scratch}/from-built")
    assert report.count() > 0 and {tuple(r) for r in report.collect()} <= {r[:10] for r in expected if r[10] == "20261010"}


def test_backtest_equals_single_watchlists(spark):
    rng = random.Random(2)
    days = day_range("20261003", "20261008")
    report = [(shift_day(ds, -back), app, app, 1, 10, f"{rng.choice([5, 12, 16, 19, 22, 28, 31])}%", rng.choice([10, 60, 120, 250]), None, None, None, ds)
              for ds in days for back in (1, 2) for app in ["A", "B", "C", "21000000"] if rng.random() < 0.8]
    called = [(rng.choice("ABC"), "t", 1, "n", o, ts(shift_day("20260930", o % 9)), "20261009") for o in range(60)]
    orders = [(o // 2, o, "20261009") for o in range(60)]
    findings = [(c, rng.choice(["A", "B", "C", None, "21000000"]), rng.choice(["20261009", "20261010"])) for c in range(30) for _ in range(2) if c % 4]
    source = write_sources(spark, {"app_case_report": report, "case_calls": called, "case_orders": orders, "case_findings": findings})
    got = {tuple(r)[:3]: tuple(r)[3:] for r in alert_rule_backtest(spark, source, days[0], days[-1]).collect()}
    assert len(got) == 45

    latest = {}
    for case, app, ds in findings:
        latest[case] = max(latest.get(case, ("", "")), (ds, app or ""))
    faults = [(min(t[5] for t in called if t[4] // 2 == case).strftime("%Y%m%d"), app) for case, (_, app) in latest.items() if app not in ("", "21000000")]
    faults = [(shift_day(day, 2), app) for day, app in faults if days[0] <= shift_day(day, 2) <= days[-1]]
    for share, sellers, growth in [(10, 50, 0.1), (20, 100, 0.2), (30, 200, 0.3), (25, 200, 0.1)]:
        watched = al.watchlist(read_source(spark, source, "app_case_report"), min_sellers=sellers, min_share=share, min_growth=growth).collect()
        watched = {(r.ds, r.appkey) for r in watched} - {(d, "21000000") for d in days}
        caught = sum(f in watched for f in faults)
        assert got[share, sellers, growth] == (len(watched), len(watched & set(faults)), caught, len(faults) - caught)
