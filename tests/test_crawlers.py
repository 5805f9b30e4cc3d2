"""Groups of addresses against comparing all pairs. All rows are made up."""

import random
from collections import defaultdict
from itertools import combinations

from casewatch.operators import overlap
from casewatch.operators.graph import connected_groups
from casewatch.plans.crawlers import ip_crawler_groups, ip_leak_suspects, ip_summary_build
from casewatch.plans.traffic import ip_traffic_report
from casewatch.sources.tables import CATALOG
from tests.fixtures import ts, write_sources


def pull(ip, order, owner=1, ds="20261001", **other):
    kinds = {"type": "order_id", "dest_type": "IP", "src_channel": "PORTAL_WEB", "ext_type": "PORTAL_WEB_URL"} | other
    return (order or 0, ts(ds), ip, owner, order, *kinds.values(), ds)


def groups_of(links):
    group = {n: n for link in links for n in link}
    for _ in group:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def plain(rows):
    orders, day_orders, day_owners = defaultdict(set), defaultdict(set), defaultdict(set)
    for _, _, ip, owner, order, kind, dest, channel, ext, ds in rows:
        if (kind, dest, channel, ext) == ("order_id", "IP", "PORTAL_WEB", "PORTAL_WEB_URL") and ip is not None and order is not None:
            orders[ip].add(order)
            day_orders[ip, ds].add(order)
            day_owners[ip, ds] |= {owner} - {None}
    group = groups_of([(a, b) for a, b in combinations(orders, 2)
                       if len(orders[a] & orders[b]) >= 5 and 10 * len(orders[a] & orders[b]) >= 3 * min(len(orders[a]), len(orders[b]))])
    out, days = set(), {r[-1] for r in rows}
    for ip, g in group.items():
        own = [i for i in group if group[i] == g]
        peak = lambda by: max(len(set().union(*(by[i, d] for i in own))) for d in days)
        out.add((ip, g, len(own), len(orders[ip]), len(set().union(*(orders[i] for i in own))), peak(day_orders), peak(day_owners)))
    return out


def test_connected_groups(spark):
    rng = random.Random(1)
    links = [(f"n{rng.randint(0, 150)}", f"n{rng.randint(0, 150)}") for _ in range(110)] + [(f"p{i:03}", f"p{i + 1:03}") for i in range(40)]
    got = connected_groups(spark.createDataFrame(links + [(None, "n1")], "a string, b string")).collect()
    assert {r.node: r.group for r in got} == groups_of(links) and len(got) == len(groups_of(links))


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(6)
    rows = []
    for i in range(60):  # eight orders that nearly all addresses pull
        rows += [pull(f"10.0.0.{i}", o, o, rng.choice(["20261001", "20261002"])) for o in range(8) if rng.random() < 0.8]
        rows += [pull(f"10.0.0.{i}", 100 * i + o, None) for o in range(10, rng.choice([11, 14, 40]))]
    for crawler in range(4):  # crawlers that share out their orders
        for i in range(5):
            rows += [pull(f"203.0.{crawler}.{i}", 10_000 * (crawler + 1) + o, o % 3, "20261003") for o in rng.sample(range(30), rng.choice([6, 15, 25]))]
    rows += rows[:100] + [pull(None, 5), pull("10.0.0.1", None), pull("x", 10_001, src_channel="portal_web")]
    got = ip_crawler_groups(spark, write_sources(spark, {"order_events": rows})).collect()
    assert {tuple(r) for r in got} == plain(rows) and len(got) == len(plain(rows))


def test_part_is_exact_and_no_links_give_no_rows(spark):
    rows = [pull("a", o) for o in range(20)] + [pull("b", o) for o in range(14, 34)]  # 6 of 20 are exactly 3 in 10
    rows += [pull("c", o) for o in range(100, 121)] + [pull("d", o) for o in range(115, 136)]  # 6 of 21 are less
    got = ip_crawler_groups(spark, write_sources(spark, {"order_events": rows})).collect()
    assert {r.src_ip for r in got} == {"a", "b"}
    assert ip_crawler_groups(spark, write_sources(spark, {"order_events": rows[:20]})).collect() == []


def test_counts_settle_orders_of_few_addresses(spark, monkeypatch):
    def compared(*_):
        raise AssertionError("no pair needs its orders looked up again")

    monkeypatch.setattr(overlap, "overlapping", compared)
    rows = [pull(ip, o) for ip, orders in {"a": range(20), "b": range(14, 34), "c": range(30, 60), "d": range(100, 103)}.items() for o in orders]
    got = ip_crawler_groups(spark, write_sources(spark, {"order_events": rows})).collect()
    assert {tuple(r) for r in got} == plain(rows) and {r.src_ip for r in got} == {"a", "b"}


def test_popular_orders_complete_the_rare_ones(spark):
    # "a" and "b" share three orders of their own and four that all addresses pull: enough only together.
    rows = [pull(ip, o) for ip in ["a", "b", *(f"other{i}" for i in range(40))] for o in range(4)]
    rows += [pull(ip, o) for ip in "ab" for o in range(10, 13)] + [pull(f"other{i}", 100 + i) for i in range(40)]
    got = ip_crawler_groups(spark, write_sources(spark, {"order_events": rows})).collect()
    assert {tuple(r) for r in got} == plain(rows) and {r.src_ip for r in got} == {"a", "b"}


def test_leak_suspects_by_hand(spark):
    # Seller 1 has 100 pulled orders, 10 of them in cases. "leak" pulled 10, 8 of those in cases; "shop" pulled all 100.
    rows = [pull("shop", o, 1) for o in range(100)] + [pull("leak", o, 1) for o in range(2, 12)] + [pull("one", 500, 2), pull("leak", None, 1), pull(None, 3, 1), pull("leak", 5, None)]
    calls = [("A", "t", 1, "n", o, ts("20261001"), "20261001") for o in (*range(10), 500, None)]
    got = {r.src_ip: r for r in ip_leak_suspects(spark, write_sources(spark, {"order_events": rows * 2, "case_calls": calls})).collect()}
    assert {ip: (r.orders, r.case_orders, r.is_suspect) for ip, r in got.items()} == {"shop": (100, 10, False), "leak": (10, 8, True), "one": (1, 1, False)}
    assert abs(got["leak"].expected - 1) < 1e-12 and abs(got["leak"].spread - (10 * 10 * 90 * 90 / (100**2 * 99)) ** 0.5) < 1e-12
    assert got["shop"].spread == got["one"].spread == 0


def test_summaries_feed_the_traffic_report(spark, scratch):
    rows = [pull("a", o, o % 60, "20261010") for o in range(70)] * 2 + [pull("b", None, None, "20261010"), pull("a", 1, 1, "20261009"), pull(None, 1), pull("c", 1, dest_type="HOST")]
    got = ip_summary_build(spark, write_sources(spark, {"order_events": rows}), out_root=f"{scratch}/summaries").collect()
    assert {(r.src_ip, r.ds, r.order_id_cnt_uv, r.owner_id_cnt) for r in got} == {("a", "20261010", 70, 60), ("b", "20261010", 0, 0), ("a", "20261009", 1, 1)} and len(got) == 3
    database = next(d.name for d in spark.catalog.listDatabases() if d.locationUri.endswith("/summaries"))
    report = ip_traffic_report(spark, CATALOG + database, out_root=f"{scratch}/summary-report").collect()
    assert [(r.src_ip, r.order_id_cnt_uv, r.new_owner_cnt, r.diff_order_cnt_uv) for r in report] == [("a", 70, 59, 69)]
