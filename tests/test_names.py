"""Name periods by hand, merged day by day. All rows are made up."""

from casewatch.plans.names import name_history
from tests.fixtures import ts, write_sources


def test_periods_follow_the_name_with_most_orders(spark, scratch):
    call = lambda title, order, ds, nick="shop", app="A", seller=1: (app, title, seller, nick, order, ts("20261001"), ds)
    rows = [call("Old", 1, "20261001"), call(" Old ", 2, "20261001"), call("New", 3, "20261001"), call("New", 3, "20261001"),
            call("New", 1, "20261003", "shop2"), call("Old", None, "20261003", ""), call("New", 1, "20261007", None), call("Old", 1, "20261008"), call("Ole", 1, "20261008"),
            call("", 1, "20261009"), call("x", 1, "20261009", app=None, seller=None)]
    source = write_sources(spark, {"case_calls": rows})
    expected = {("app", "A", "Old", "20261001", "20261002"), ("app", "A", "New", "20261003", "20261007"), ("app", "A", "Ole", "20261008", None),
                ("seller", "1", "shop", "20261001", "20261002"), ("seller", "1", "shop2", "20261003", "20261007"), ("seller", "1", "shop", "20261008", None)}
    assert {tuple(r) for r in name_history(spark, source, out_root=f"{scratch}/names").collect()} == expected
    for days in (["20261008", "20261001"], ["20261003"], ["20261003", "20261007", "20261009"]):
        merged = {tuple(r) for r in name_history(spark, source, days, out_root=f"{scratch}/names-merged").collect()}
    assert merged == expected
