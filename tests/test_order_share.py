"""A seller's order shares by address, worked out by hand."""

import tempfile

from casewatch.plans.attribution import seller_ip_order_share
from casewatch.sources.tables import SOURCE_SCHEMAS


def test_shares_of_a_small_source(spark):
    schema = SOURCE_SCHEMAS["order_events"]
    pulls = [(1, "10.0.0.1", 11), (1, "10.0.0.1", 11), (1, "10.0.0.1", 12), (1, "10.0.0.2", 12),
             (2, "10.0.0.1", 19), (2, None, 18), (None, "10.0.0.1", 17), (2, "10.0.0.3", None)]
    rows = [tuple({"type": "order_id", "owner_id": s, "dst_addr": a, "order_id": o}.get(f) for f in schema.names) for s, a, o in pulls]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/order_events.parquet")
    assert sorted(map(tuple, seller_ip_order_share(spark, folder).collect())) == [
        (1, "10.0.0.1", 2, 3, 0.66667), (1, "10.0.0.2", 1, 3, 0.33333), (2, "10.0.0.1", 1, 1, 1.0)]
