from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from casewatch.operators.ranking import top_k_with_ties


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["d1", "d2", "d3"]), st.integers(0, 400), st.one_of(st.none(), st.integers(0, 12))),
                min_size=1, max_size=120, unique_by=lambda r: (r[0], r[1])),
       st.integers(1, 6), st.integers(1, 8))
def test_salted_top_k_equals_plain_rank(spark, rows, k, buckets):
    df = spark.createDataFrame(rows, "g string, id long, v long")
    got = sorted(tuple(r) for r in top_k_with_ties(df, ["g"], "v", k, "rk", salt_buckets=buckets).collect())
    w = Window.partitionBy("g").orderBy(F.col("v").desc())
    plain = df.where(F.col("v").isNotNull()).withColumn("rk", F.rank().over(w).cast("int")).where(F.col("rk") <= k)
    assert got == sorted(tuple(r) for r in plain.collect())
