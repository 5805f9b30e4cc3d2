"""City stays against a plain walk through each device's fixes. All fixes are made up."""

import datetime as dt
import random
from itertools import groupby

from casewatch.plans.devices import device_city_stays
from tests.fixtures import write_sources


def plain(rows):
    best = {}
    for cuid, city, time, product, _ in rows:
        if product == "lbs" and time and cuid and city and city[:-1]:
            best[cuid, time] = max(best.get((cuid, time), ""), city[:-1])
    out = set()
    for cuid, fixes in groupby(sorted(best.items()), key=lambda x: x[0][0]):
        runs = [(city, [t for (_, t), _ in run]) for city, run in groupby(fixes, key=lambda x: x[1])]
        for i, (city, times) in enumerate(runs):
            out.add((cuid, city, times[0], times[-1], len(times), runs[i - 1][0] if i else None, i == len(runs) - 1))
    return out


def test_stays_equal_a_plain_walk(spark):
    rng, rows = random.Random(5), []
    for device in range(40):
        change = rng.choice([0.02, 0.3, 0.9])
        city = "北京市"
        for _ in range(rng.choice([1, 5, 60])):
            if rng.random() < change:
                city = rng.choice(["北京市", "上海市", "Paris", "杭州市 "])
            time = dt.datetime(2026, 10, rng.randint(1, 6), rng.randint(0, 23), rng.randint(0, 3))
            rows.append((f"d{device}", city, time, rng.choice(["lbs"] * 9 + ["LBS"]), "20261001"))
    rows += rows[:50] + [("", "北京市", rows[0][2], "lbs", "20261001"), (None, "北京市", rows[0][2], "lbs", "20261001"), ("x", "市", rows[0][2], "lbs", "20261001"),
                         ("x", None, rows[0][2], "lbs", "20261001"), ("x", "北京市", None, "lbs", "20261001"), ("x", "北京市", rows[0][2], None, "20261001")]
    got = device_city_stays(spark, write_sources(spark, {"device_fixes": rows})).collect()
    assert {tuple(r) for r in got} == plain(rows) and len(got) == len(plain(rows))


def test_returning_within_a_day_is_a_new_stay(spark):
    at = lambda day, hour: dt.datetime(2026, 10, day, hour)
    rows = [("d", c + "市", at(day, hour), "lbs", "x") for c, day, hour in [("a", 1, 1), ("b", 1, 2), ("a", 1, 3), ("a", 2, 1), ("a", 3, 1), ("b", 3, 2), ("a", 3, 3)]]
    got = sorted(tuple(r)[1:] for r in device_city_stays(spark, write_sources(spark, {"device_fixes": rows})).collect())
    assert got == [("a", at(1, 1), at(1, 1), 1, None, False), ("a", at(1, 3), at(3, 1), 3, "b", False), ("a", at(3, 3), at(3, 3), 1, "b", True),
                   ("b", at(1, 2), at(1, 2), 1, "a", False), ("b", at(3, 2), at(3, 2), 1, "a", False)]
