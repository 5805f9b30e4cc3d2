"""Early alerts against a plain recount, with rows that arrive late, repeatedly and after a stop. All rows are made up."""

import datetime as dt
import os
import random
import tempfile
from collections import defaultdict

from casewatch.sources.tables import SOURCE_SCHEMAS
from casewatch.streaming.early_alerts import ip_early_alerts_stream

LIMITS = {"orders": 12, "sellers": 6, "new_sellers": 4}
DAYS = ["20260930", "20261001", "20261002"]


def plain(rows):
    seen = defaultdict(dict)
    for _, time, ip, owner, order, kind, dest, channel, ext, ds in rows:
        if (kind, dest, channel, ext) == ("order_id", "IP", "PORTAL_WEB", "PORTAL_WEB_URL") and ip:
            for what, thing in (("orders", order), ("sellers", owner)):
                if thing is not None:
                    seen[ds, ip, what][thing] = min(time, seen[ds, ip, what].get(thing, time))
    for (ds, ip, what), firsts in list(seen.items()):
        if what == "sellers":
            before = (dt.datetime.strptime(ds, "%Y%m%d") - dt.timedelta(1)).strftime("%Y%m%d")
            seen[ds, ip, "new_sellers"] = {s: t for s, t in firsts.items() if s not in seen.get((before, ip, "sellers"), ())}
    return {(*key, len(firsts), sorted(firsts.values())[LIMITS[key[2]] - 1]) for key, firsts in seen.items() if len(firsts) >= LIMITS[key[2]]}


def event(rng, i):
    day = rng.choice(DAYS)
    time = dt.datetime.strptime(day, "%Y%m%d") + dt.timedelta(minutes=rng.randint(0, 20), seconds=rng.choice([0, 0, 5]))
    return (i, time, rng.choice(["1.1.1.1", "1.1.1.1", "2.2.2.2", None]), rng.choice([None, *range(12)]), rng.choice([None, *range(25)]),
            "order_id", "IP", rng.choice(["PORTAL_WEB"] * 5 + ["portal_web"]), "PORTAL_WEB_URL", day)


def test_late_and_repeated_rows_and_a_replayed_batch(spark):
    rng, folder, out = random.Random(3), tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows, run = [], lambda: {tuple(r) for r in ip_early_alerts_stream(spark, folder, out, LIMITS, max_files_per_trigger=1).collect()}
    for arrival in range(3):
        new = [event(rng, 1000 * arrival + i) for i in range(90)] + rows[:20]
        rows += new
        spark.createDataFrame(new, SOURCE_SCHEMAS["order_events"]).coalesce(1).write.mode("append").parquet(f"{folder}/order_events.parquet")
        assert run() == plain(rows) and plain(rows)
    # Without its mark of success the last batch runs again, as after a stop half-way.
    stream = next(os.path.join(d, "commits") for d, names, _ in os.walk(out) if "commits" in names)
    last = max((f for f in os.listdir(stream) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(f"{stream}/{name}"):
            os.remove(f"{stream}/{name}")
    assert run() == plain(rows)
