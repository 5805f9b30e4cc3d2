"""New members of a day against those of the day before."""

from casewatch.operators.trends import new_members


def test_a_pair_is_new_unless_it_was_there_the_day_before(spark):
    pairs = [("20260930", "a", 1), ("20261001", "a", 1), ("20261001", "a", 2), ("20261001", "a", 2), ("20261003", "a", 1),
             ("20261001", None, 5), ("20261002", None, 5), ("20261001", "b", None), ("20261002", "b", None), (None, "c", 7)]
    got = {(r.ds, r.dst_addr): r.new_owner_cnt for r in new_members(spark.createDataFrame(pairs, "ds string, dst_addr string, owner_id long")).collect()}
    assert got == {("20260930", "a"): 1, ("20261001", "a"): 1, ("20261003", "a"): 1, ("20261001", None): 1, ("20261002", None): 1,
                   ("20261001", "b"): 0, ("20261002", "b"): 0, (None, "c"): 1}
