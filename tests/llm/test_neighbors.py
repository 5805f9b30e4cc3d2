"""The multi-index search against brute force."""

import numpy as np

from casewatch.llm.neighbors import MultiIndex, cells_by_distance, nearest_vectors


def plain(rows, queries, k=10):
    out = {}
    for q, v in queries:
        near = sorted((float(np.sqrt(((np.array(v, float) - np.array(x, float)) ** 2).sum())), i) for i, x in rows if i != q)
        out[q] = near[:k]
    return out


def found(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert len(out[r.query_id]) == r.rank
    return out


def test_cells_come_by_summed_distance():
    rng = np.random.default_rng(1)
    left, right = rng.random(7), rng.random(5)
    sums = [left[a] + right[b] for a, b in cells_by_distance(left, right)]
    assert len(sums) == 35 and sums == sorted(sums)


def test_small_tables_are_searched_exactly(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.integers(0, 3, 4).astype(float).tolist()) for i in range(300)]
    rows = [(i, v) for i, v in rows if any(v)] + [(i, [1.0, 1.0, 1.0, 1.0]) for i in range(300, 360)]
    odd = [(400, None), (401, [0.0] * 4), (402, [1.0, None, 0.0, 0.0]), (403, [float("nan")] * 4), (404, [1.0, float("inf"), 0.0, 0.0]), (405, [1.0]), (None, [1.0] * 4), rows[5]]
    df = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<float>, cell int")
    queries = [r for r in rows if r[0] % 5 == 0]
    got = found(MultiIndex.build(df).search(df.where("vec_id % 5 = 0").withColumnRenamed("vec_id", "query_id")).collect())
    assert got == plain(rows, queries)
    few = df.where("vec_id in (300, 301, 400)")
    assert found(MultiIndex.build(few).search(few.withColumnRenamed("vec_id", "query_id")).collect()) == {300: [(0.0, 301)], 301: [(0.0, 300)]}
    assert MultiIndex.build(df.where("vec_id = 400")) is None


def test_recall(spark, data_root):
    source = str(data_root / "sf0.1")
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{source}/embeddings.parquet").collect()
            if r.embedding is not None and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)]
    got = found(nearest_vectors(spark, source).collect())
    wanted = plain(rows, [r for r in rows if r[0] % 100 == 0])
    assert got.keys() == wanted.keys()
    hits = [len({i for _, i in got[q]} & {i for _, i in near}) / len(near) for q, near in wanted.items()]
    assert np.mean(hits) >= 0.9
