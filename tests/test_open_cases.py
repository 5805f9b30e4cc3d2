"""Pulls of orders already in a case, against a plain recount while both tables arrive in pieces. All rows are made up."""

import datetime as dt
import random
import tempfile

import pytest

from casewatch.sources.tables import SOURCE_SCHEMAS
from casewatch.streaming.open_cases import open_case_pulls_stream

DAYS = ["20260930", "20261001", "20261002", "20261003"]


def plain(events, cases):
    added = {}
    for case, order, ds in cases:
        if order is not None:
            added[case, order] = min(ds, added.get((case, order), ds))
    found = {}
    for event, time, ip, _, order, kind, dest, channel, ext, _ in events:
        if (kind, dest, channel, ext) == ("order_id", "IP", "PORTAL_WEB", "PORTAL_WEB_URL") and ip:
            for (case, wanted), ds in added.items():
                if wanted == order and time.strftime("%Y%m%d") > ds:
                    found.setdefault((case, order, ip), {})[event] = time
    return {(*key, len(times), min(times.values()), max(times.values())) for key, times in found.items()}


def event(rng, i):
    time = dt.datetime.strptime(rng.choice(DAYS), "%Y%m%d") + dt.timedelta(minutes=rng.choice([0, 5, 1439]))
    return (i, time, rng.choice(["1.1.1.1", "2.2.2.2", None]), 1, rng.choice([None, *range(12)]),
            rng.choice(["order_id"] * 4 + ["mobile"]), "IP", "PORTAL_WEB", "PORTAL_WEB_URL", time.strftime("%Y%m%d"))


@pytest.mark.parametrize("case_delay", [None, "30 days"])
def test_rows_of_both_tables_in_any_order(spark, case_delay):
    rng = random.Random(5)
    folder, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    events, cases, sizes = [], [], []
    for arrival in range(3):
        new = {"order_events": [event(rng, 100 * arrival + i) for i in range(40)] + events[:10],
               "case_orders": [(rng.randint(1, 3), rng.choice([None, *range(12)]), rng.choice(DAYS)) for _ in range(4)] + cases[:2]}
        events, cases = events + new["order_events"], cases + new["case_orders"]
        for name, rows in new.items():
            spark.createDataFrame(rows, SOURCE_SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
        found = {tuple(r) for r in open_case_pulls_stream(spark, folder, out, case_delay).collect()}
        assert found == plain(events, cases)
        sizes.append(len(found))
    assert 0 < sizes[0] < sizes[-1]
