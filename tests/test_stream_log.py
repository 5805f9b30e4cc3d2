"""The log of a stream: repeated batches, folded pieces and a fold that stopped half-way. All rows are made up."""

import os
import tempfile

from casewatch.streaming.log import StreamLog


def test_batches_can_run_again_and_are_folded(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = StreamLog(spark, folder, "ip string, owner bigint", max_pieces=2)
    batch = lambda *rows: spark.createDataFrame(rows, "ip string, owner bigint, ds string")
    rows = lambda days=None: sorted(tuple(r) for r in log.read(days).collect())
    assert rows() == [] and log.add(batch(), 0) == []

    assert log.add(batch(("a", 1, "20261001"), ("a", 1, "20261001"), ("b", 2, "20261002")), 1) == ["20261001", "20261002"]
    second = batch(("a", 1, "20261001"), ("c", 3, "20261001"))
    assert log.add(second, 2) == log.add(second, 2) == ["20261001"]
    assert rows(["20261001"]) == [("a", 1, "20261001"), ("c", 3, "20261001")]

    log.add(batch(("d", 4, "20261001")), 3)
    home = f"{folder}/ds=20261001"
    assert log._pieces("20261001") == ["piece=upto-3"]
    log.add(batch(("e", 5, "20261001")), 4)
    assert log._pieces("20261001") == ["piece=upto-3", "piece=batch-4"]
    expected = sorted([("a", 1, "20261001"), ("c", 3, "20261001"), ("d", 4, "20261001"), ("e", 5, "20261001")])
    assert rows(["20261001"]) == expected and rows() == sorted([*expected, ("b", 2, "20261002")])

    # A folded piece without its mark of success was not finished: the batches count again.
    os.remove(f"{home}/piece=upto-3/_SUCCESS")
    assert len(log._pieces("20261001")) == 4 and rows(["20261001"]) == expected
