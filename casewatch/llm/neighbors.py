"""Approximate nearest neighbours with an inverted multi-index.

Each half of a vector has its own codebook, so K centroids a half make K x K
cells. A query visits cells in the order of their summed distance to its two
halves, which a heap yields without looking at all of them, until they hold
enough vectors; those are then ranked by exact distance. The sum at which the
walk ends tells for any cell whether it was visited, so a query travels once
per left centroid, not once per cell.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.llm.storage import corpus_table, sampled, written

#: Vectors that the codebooks are fitted on, about; every vector is indexed.
FIT_VECTORS = 20_000
#: Centroids of each half, at most, which bounds the table of cell sizes that goes to every task.
MOST_CENTROIDS = 1024
#: Distinct vectors that a cell holds on average, as long as the centroids suffice.
CELL = 4
#: Vectors of a left centroid that are compared in one task.
BLOCK = 4096


def usable(vector: Column, size: int) -> Column:
    """Whether a vector has ``size`` components, all finite, and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == size) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def kmeans(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centroids of ``points`` by Lloyd's method from a fixed start."""
    rng = np.random.default_rng(0)
    centroids = points[rng.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        near = nearest(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, near, points)
        counts = np.bincount(near, minlength=len(centroids))
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    return centroids


def squared(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances of each point to each of ``others``, up to rounding."""
    return (points ** 2).sum(1)[:, None] - 2 * points @ others.T + (others ** 2).sum(1)


def nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate([squared(points[i:i + 4096], centroids).argmin(1) for i in range(0, len(points), 4096)] or [np.zeros(0, int)])


def cells_by_distance(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of centroids by ascending sum of the query's distances to them."""
    a, b = left.argsort(kind="stable"), right.argsort(kind="stable")
    heap, seen = [(left[a[0]] + right[b[0]], 0, 0)], {(0, 0)}
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(a[i]), int(b[j])
        for i, j in ((i + 1, j), (i, j + 1)):
            if i < len(a) and j < len(b) and (i, j) not in seen:
                seen.add((i, j))
                heapq.heappush(heap, (left[a[i]] + right[b[j]], i, j))


@dataclass(frozen=True)
class MultiIndex:
    """Distinct vectors by cell. ``entries``: vector, ids (ascending, as many as a search can return), their centroids, block."""

    entries: DataFrame
    books: tuple[np.ndarray, np.ndarray]
    sizes: np.ndarray
    most: int

    @classmethod
    def build(cls, vectors: DataFrame, most: int = 10) -> MultiIndex | None:
        """An index of ``vectors`` (vec_id, embedding) for searches of up to ``most`` neighbours; None without a usable vector.

        The first usable vector by id sets the number of components. Equal
        vectors share one entry with their smallest ids: no search needs more
        than ``most`` of them besides its own.
        """
        rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where("vec_id is not null")
        first = rows.where(usable(F.col("vector"), F.size("vector"))).orderBy("vec_id").select(F.size("vector")).first()
        if first is None:
            return None
        half = max(1, first[0] // 2)
        # A vector may be that of a third of all rows, so its ids are first cut to the smallest within parts.
        smallest = lambda ids: F.slice(F.array_sort(F.array_distinct(ids)), 1, most + 1)
        parts = rows.where(usable(F.col("vector"), F.lit(first[0]))).groupBy("vector", F.pmod(F.xxhash64("vec_id"), F.lit(256)).alias("part"))
        parts = parts.agg(smallest(F.collect_set("vec_id")).alias("ids"))
        distinct = written(parts.groupBy("vector").agg(smallest(F.flatten(F.collect_list("ids"))).alias("ids")), "vectors")
        points = np.array([r[0] for r in sampled(distinct.select("vector"), "vector", FIT_VECTORS).collect()])
        k = int(min(MOST_CENTROIDS, max(1, (distinct.count() / CELL) ** 0.5)))
        books = kmeans(points[:, :half], k), kmeans(points[:, half:], k)
        width = len(books[1])

        def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    v = np.array(batch.vector.tolist())
                    yield batch.assign(first=nearest(v[:, :half], books[0]), second=nearest(v[:, half:], books[1]))

        placed = written(distinct.mapInPandas(assign, "vector array<double>, ids array<long>, first int, second int"), "vector-cells")
        sizes = np.zeros((len(books[0]), len(books[1])), np.int64)
        for first, second, count in placed.groupBy("first", "second").count().collect():  # at most MOST_CENTROIDS squared rows
            sizes[first, second] = count
        blocks = F.get(F.array(*[F.lit(1 + int(n) // BLOCK) for n in sizes.sum(1)]), F.col("first"))
        entries = placed.withColumn("block", F.pmod(F.xxhash64("vector"), blocks))
        return cls(entries, books, sizes, most)

    def search(self, queries: DataFrame, k: int = 10, share: float = 0.35, least: int = 4000) -> DataFrame:
        """The ``k`` nearest found for each of ``queries`` (query_id, embedding), which never find their own id.

        Cells are visited until they hold ``least`` distinct vectors and the
        ``share`` of all. The default suits vectors without clusters; clustered
        ones reach the same recall with far less. Ties go to smaller ids.
        """
        if k > self.most:
            raise ValueError(f"the index was built for up to {self.most} neighbours")
        books, sizes, half = self.books, self.sizes, self.books[0].shape[1]
        candidates, blocks = max(least, share * sizes.sum()), 1 + sizes.sum(1) // BLOCK

        def reach(left: np.ndarray, right: np.ndarray) -> float:
            """The summed distance of the last cell that a query visits."""
            held = 0
            for a, b in cells_by_distance(left, right):
                held += sizes[a, b]
                if held >= candidates:
                    break
            return left[a] + right[b]

        def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for q in batch.asked:
                    left, right = (squared(x[None], book)[0] for x, book in zip((q[:half], q[half:]), books))
                    last = reach(left, right)
                    cells = [(int(a), block) for a in np.flatnonzero(left + right.min() <= last) for block in range(blocks[a])]
                    yield pd.DataFrame({"asked": [q] * len(cells), "reach": last, "first": [c[0] for c in cells], "block": [c[1] for c in cells]})

        def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
            found = []
            if len(asked) and len(held):
                vectors, ids, second = np.array(held.vector.tolist()), held.ids.to_numpy(), held.second.to_numpy()
                centroid = books[0][held["first"].iloc[0]]
                for q, last in zip(asked.asked, asked.reach):
                    sums = squared(q[None, :half], centroid[None])[0, 0] + squared(q[None, half:], books[1])[0]
                    own = np.flatnonzero(sums[second] <= last * (1 + 1e-9))
                    distance = np.sqrt(((vectors[own] - q) ** 2).sum(1))
                    far = np.partition(distance, k)[k] if len(distance) > k else np.inf  # one more than k, for the query's own id
                    near = sorted((float(distance[i]), int(x)) for i in np.flatnonzero(distance <= far) for x in ids[own[i]])
                    found.append((q, [{"score": d, "vec_id": x} for d, x in near[:k + 1]]))
            return pd.DataFrame(found, columns=["asked", "near"])

        rows = queries.select("query_id", F.col("embedding").cast("array<double>").alias("asked"))
        rows = rows.where(F.col("query_id").isNotNull() & usable(F.col("asked"), F.lit(half + books[1].shape[1])))
        # Each distinct query vector is searched once; the walk is long for its few bytes, so small tables are spread as well.
        spread = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        visits = rows.select("asked").distinct().repartition(spread, "asked").mapInPandas(visit, "asked array<double>, reach double, first int, block long")
        near = (visits.groupBy("first", "block").cogroup(self.entries.groupBy("first", "block"))
                .applyInPandas(compare, "asked array<double>, near array<struct<score:double,vec_id:long>>"))
        near = near.groupBy("asked").agg(F.slice(F.sort_array(F.flatten(F.collect_list("near"))), 1, k + 1).alias("near"))
        others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
        found = rows.distinct().join(near, "asked").select("query_id", F.posexplode(others).alias("rank", "found"))
        return found.select("query_id", (F.col("rank") + 1).alias("rank"), "found.vec_id", "found.score")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, by Euclidean distance."""
    vectors = corpus_table(spark, source_dir, "embeddings").select("vec_id", "embedding")
    index = MultiIndex.build(vectors)
    if index is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return index.search(vectors.where("vec_id % 100 = 0").withColumnRenamed("vec_id", "query_id"))
