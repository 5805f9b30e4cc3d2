"""Case jobs against hand-derived results and the conditions that define them. All rows are made up."""

import random
from collections import defaultdict

from casewatch.plans import cases
from tests.fixtures import ts, write_sources


def call(app, order, seller=1, day="20261001", ds=None):
    return (app, "t", seller, "nick", order, ts(day), ds or day)


def test_culpability_moves_to_the_app_behind_shared_orders(spark):
    # A called 1 to 6, alone on 1 to 3; B only ever called orders together with A; C has two of its own.
    rows = [call("A", o) for o in range(1, 7)] + [call("B", o) for o in (4, 5, 6)] + [call("C", o) for o in (7, 8)] * 2
    rows += [call(None, 1), call("A", None)]
    got = {r.appkey: r for r in cases.app_culpability(spark, write_sources(spark, {"case_calls": rows})).collect()}
    assert {a: (r.case_orders, r.sole_orders) for a, r in got.items()} == {"A": (6, 3), "B": (3, 0), "C": (2, 2)}
    # The best shares are 6/8, 0 and 2/8; a pull of at most 1.0005 keeps the rest of B small.
    assert abs(got["A"].culpability - 0.75) < 0.01 and got["B"].culpability < 0.01 and abs(got["C"].culpability - 0.25) < 0.001
    assert abs(sum(r.expected_leaks for r in got.values()) - 8) < 1e-9 and abs(got["C"].expected_leaks - 2) < 1e-9


def test_culpability_is_close_to_the_maximum(spark):
    rng = random.Random(8)
    orders = {o: rng.sample("ABCDEFGH", rng.choice([2, 2, 3, 4])) for o in range(300)}
    orders |= {o: ["A"] for o in range(300, 310)}
    rows = [call(a, o) for o, apps in orders.items() for a in apps]
    got = {r.appkey: r for r in cases.app_culpability(spark, write_sources(spark, {"case_calls": rows})).collect()}
    pull = defaultdict(float)
    for apps in orders.values():
        for a in apps:
            pull[a] += 1 / sum(got[b].culpability for b in apps) / len(orders)
    assert max(pull.values()) <= 1.001 and abs(sum(r.culpability for r in got.values()) - 1) < 1e-9
    for a, r in got.items():
        assert abs(r.expected_leaks - r.culpability * pull[a] * len(orders)) < 1e-6 and r.expected_leaks >= r.sole_orders - 1e-9


def test_culpability_without_calls(spark):
    assert cases.app_culpability(spark, write_sources(spark, {"case_calls": []})).collect() == []


def test_case_attribution_by_hand(spark):
    # Seller 1's history before 20261005: A called 3 orders, B 1, so the priors are 0.75 and 0.25.
    history = [call("A", o, ds="20261002") for o in (1, 2, 3)] + [call("B", 3, ds="20261004"), call("B", 9, ds="20261005")]
    # The case's orders: A called 10, B called 10 and 11, an unknown app called 11; seller 2 has one app, new to it.
    case = [call("A", 10, day="20261006"), call("B", 10, day="20261005"), call("B", 11, day="20261006"), call(None, 11, day="20261006"), call("B", 12, seller=2, day="20261007")]
    history.append(call("C", None, ds="20261001"))  # names no order, so its share is 0
    case.append(call("C", 11, day="20261006"))
    tables = {"case_calls": history + case + case[:2] + [call("A", 10, seller=None)], "case_orders": [(7, o, "20261008") for o in (10, 11, 12, 10, None)] + [(8, 99, "20261008")],
              "case_findings": [(7, "B", "20261009"), (7, None, "20261009"), (7, "A", "20261008"), (8, "B", "20261009")]}
    source = write_sources(spark, tables)
    got = {(r.case_id, r.seller_id, r.appkey): tuple(r)[2:3] + tuple(r)[4:] for r in cases.case_attribution(spark, source).collect()}
    # Scores: A 0.2 * 0.75 = 0.15, B 0.4 * 0.25 = 0.1, unknown 0.2 * 1 = 0.2, C 0; they sum to 0.45.
    assert got == {(7, 1, "A"): ("20261005", 1, 0.2, 0.75, 0.333, 2), (7, 1, "B"): ("20261005", 2, 0.4, 0.25, 0.222, 3),
                   (7, 1, "C"): ("20261005", 1, 0.2, 0.0, 0.0, 4),
                   (7, 1, None): ("20261005", 1, 0.2, 1.0, 0.444, 1), (7, 2, "B"): ("20261007", 1, 1.0, 1.0, 1.0, 1)}
    bands = {r.band: tuple(r)[1:] for r in cases.attribution_check(spark, source).collect()}
    assert bands == {3: (1, 0, 0.0, 0.333, 0, 0), 0: (1, 0, 0.0, 0.0, 0, 0), 2: (1, 1, 1.0, 0.222, 0, 0), 4: (1, 0, 0.0, 0.444, 1, 0), 10: (1, 1, 1.0, 1.0, 1, 1)}


def test_exposure_by_hand(spark):
    # A is at fault in case 1, proven by orders of 2 and 4 October; B was cleared by a later finding.
    calls = [call("A", 1, day="20261002"), call("A", 2, day="20261004"), call("A", 10, seller=5, day="20261002"), call("A", 11, seller=5, day="20261004"), call("A", 12, day="20261003"),
             call("A", 13, day="20261005"), call("A", 3, seller=6, day="20261003"), call("A", 14, seller=None, day="20261003"), call("B", 3), call("B", 15)]
    orders, findings = [(1, 1, "x"), (1, 2, "x"), (2, 3, "x")], [(1, "A", "20261009"), (2, "B", "20261008"), (2, None, "20261009")]
    got = cases.fault_app_exposure(spark, write_sources(spark, {"case_calls": calls * 2, "case_orders": orders, "case_findings": findings})).collect()
    assert {tuple(r) for r in got} == {("A", 5, 2, ts("20261002"), ts("20261004"), False), ("A", 1, 1, ts("20261003"), ts("20261003"), True)}


def test_fault_model_learns_the_guilty_app(spark, scratch):
    rng = random.Random(4)
    calls, orders, findings = [], [], []
    for case in range(240):  # BAD is at fault in most cases that it takes part in, whatever its share
        apps = rng.sample(["BAD", "x", "y", "z"], rng.choice([1, 2, 3]))
        for order in range(10 * case, 10 * case + 4):
            orders.append((case, order, "20260920"))
            calls += [call(a, order) for a in apps if rng.random() < 0.7]
        if case % 10:
            guilty = "BAD" if "BAD" in apps and rng.random() < 0.9 else rng.choice(apps)
            findings.append((case, guilty, "20260925" if case < 120 else "20261005"))
    findings += [(3, None, "20261002"), (500, "x", "20260925")]
    source = write_sources(spark, {"case_calls": calls, "case_orders": orders, "case_findings": findings})
    got = cases.case_fault_model(spark, source, out_root=f"{scratch}/faults").collect()
    called = {(o // 10, a) for a, _, _, _, o, _, _ in calls}
    early = {c for c, _, ds in findings if ds <= "20261001"}
    assert {(r.case_id, r.appkey) for r in got} == {(c, a) for c, a in called if c not in early} and len(got) == len({(r.case_id, r.appkey) for r in got})
    sums = defaultdict(float)
    for r in got:
        sums[r.case_id] += r.fault_prob
    assert all(abs(s - 1) < 1e-9 for s in sums.values())
    quality = cases.fault_model_quality(spark, source, out_root=f"{scratch}/faults").first()
    assert quality.cases > 30 and quality.model_surprise < 0.8 * quality.share_surprise


def test_fault_model_on_the_sample(spark, sf001, scratch):
    assert cases.case_fault_model(spark, sf001, out_root=f"{scratch}/sample").count() > 0
    quality = cases.fault_model_quality(spark, sf001, out_root=f"{scratch}/sample").first()
    assert quality.cases >= 50 and quality.model_surprise < 0.95 * quality.share_surprise


def test_fault_model_without_findings(spark, scratch):
    tables = {"case_calls": [call("A", 1), call("B", 1), call("A", 2)], "case_orders": [(1, 1, "20261001"), (1, 2, "20261001")], "case_findings": []}
    got = cases.case_fault_model(spark, write_sources(spark, tables), out_root=f"{scratch}/none").collect()
    assert {r.appkey: round(r.fault_prob, 9) for r in got} == {"A": round(2 / 3, 9), "B": round(1 / 3, 9)}
