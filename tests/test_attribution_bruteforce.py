"""The attribution against a plain-Python brute force on random made-up call rows."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from casewatch.operators import attribution as attr
from casewatch.sources.tables import SOURCE_SCHEMAS

DAYS = ["20261005", "20261006", "20261007", "20261008", "20261009"]


def _round(n, d, s):
    return int((Decimal(n) / Decimal(d)).quantize(Decimal(1).scaleb(-s), rounding=ROUND_HALF_UP).scaleb(s))


def _brute(rows, base, case):
    hist = defaultdict(set)
    for app, _t, seller, _n, order, _ts, ds in rows:
        if ds <= base and seller is not None:
            hist[(seller, app)]
            if order is not None:
                hist[(seller, app)].add(order)
    tot = defaultdict(int)
    for (seller, _app), orders in hist.items():
        tot[seller] += len(orders)
    prior = {k: (_round(len(v), tot[k[0]], 5) if tot[k[0]] else None) for k, v in hist.items()}
    case_sets = defaultdict(set)
    for app, _t, seller, _n, order, ts, ds in rows:
        if seller is None or ts is None or ds < case or ts.strftime("%Y%m%d") < case:
            continue
        key = (ts.strftime("%Y%m%d"), seller, app)
        case_sets[key]
        if order is not None:
            case_sets[key].add(order)
    day_tot = defaultdict(int)
    for (d, seller, _app), orders in case_sets.items():
        day_tot[(d, seller)] += len(orders)
    scores = {}
    for (d, seller, app), orders in case_sets.items():
        t = day_tot[(d, seller)]
        lik = _round(len(orders), t, 5) if t else None
        p = prior.get((seller, app)) if app is not None else None
        p = 100000 if p is None else p
        scores[(d, seller, app)] = None if lik is None else _round(lik * p, 10**10, 3)
    ev = defaultdict(lambda: None)
    for (d, seller, _app), sc in scores.items():
        if sc is not None:
            ev[(d, seller)] = (ev[(d, seller)] or 0) + sc
    out = {}
    for (d, seller, app), sc in scores.items():
        e = ev[(d, seller)]
        post = _round(sc, e, 3) if sc is not None and e else None
        out[(d, seller, app)] = (sc, e, post)
    return out


row = st.tuples(
    st.sampled_from(["a", "b", "c", None]), st.just("t"), st.sampled_from([1, 2, None]), st.sampled_from(["n1", "n2", None]),
    st.sampled_from([10, 11, 12, 13, None]),
    st.one_of(st.none(), st.builds(lambda d, h: dt.datetime.strptime(d, "%Y%m%d").replace(hour=h),
                                   st.sampled_from(DAYS), st.integers(0, 23))),
    st.sampled_from(DAYS))


@settings(max_examples=25, deadline=None)
@given(st.lists(row, min_size=1, max_size=40))
def test_posterior_matches_brute_force(spark, rows):
    calls = spark.createDataFrame(rows, SOURCE_SCHEMAS["case_calls"])
    prior = attr.seller_app_prior(calls, "20261006", "x")
    post = attr.seller_app_posterior(calls, prior, "20261007").collect()
    got = {}
    for r in post:
        def u(v, s=3):
            return None if v is None else round(v * 10**s)
        got[(r.event_date, r.seller_id, r.appkey)] = (u(r.s_bayes_app_prob), u(r.s_bayes_prob), u(r.app_poster_prob))
    assert got == _brute(rows, "20261006", "20261007")
