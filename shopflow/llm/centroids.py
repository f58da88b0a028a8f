"""Clusters of vectors around whole-number centroids, found by an equal-average equal-variance search.

The centroids are sorted by the sum of their components.  A vector looks at them outwards from its own
sum.  For sums ``S``, sizes ``m`` and ``V = sqrt(m * sum(x * x) - S * S)``, the squared distance ``d`` of
two vectors obeys ``m * d >= (S1 - S2)**2`` and ``m * d >= (S1 - S2)**2 + (V1 - V2)**2``.  The first tells
where the search can end, the second which centroids need no look; the rest are compared in exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow import session
from shopflow.sources import tables

#: Scaled components are held within this bound, so that no sum of squares leaves 64 bits.
LARGEST = 1 << 24
_FAR = 3_037_000_499  # its square just fits 63 bits, and is beyond every bound that is compared with it


def _spread(vectors: np.ndarray, sums: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors.shape[1] * np.einsum("ij,ij->i", vectors, vectors) - sums * sums).astype(float))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector's nearest centroid, the smallest of equally near ones, and the squared distance."""
    count, size = centroids.shape
    order = np.argsort(centroids.sum(1), kind="stable")
    centres = centroids[order]
    centre_sums, sums = centres.sum(1), vectors.sum(1)
    centre_spreads, spreads = _spread(centres, centre_sums), _spread(vectors, sums)
    edged = np.concatenate([[-_FAR], centre_sums, [_FAR]])  # position p of the sorted centroids is edged[p + 1]

    above = np.searchsorted(centre_sums, sums)
    below = above - 1
    best = np.full(len(vectors), (1 << 62) // size)
    number = np.full(len(vectors), count)
    rows = np.arange(len(vectors))
    while rows.size:
        up = np.where(above[rows] < count, edged[above[rows] + 1] - sums[rows], _FAR)
        down = np.where(below[rows] >= 0, sums[rows] - edged[below[rows] + 1], _FAR)
        gap = np.minimum(up, down)
        within = gap * gap <= size * best[rows]
        rows, gap, upwards = rows[within], gap[within], (up <= down)[within]
        at = np.where(upwards, above[rows], below[rows])
        above[rows] += upwards
        below[rows] -= ~upwards
        # a little room for rounding: what might be as near is compared exactly
        bound = (gap * gap + (spreads[rows] - centre_spreads[at]) ** 2) * (1 - 1e-9) - 1
        close = bound <= size * best[rows]
        looked, at = rows[close], at[close]
        apart = vectors[looked] - centres[at]
        distance = np.einsum("ij,ij->i", apart, apart)
        named = order[at]
        better = (distance < best[looked]) | ((distance == best[looked]) & (named < number[looked]))
        best[looked[better]], number[looked[better]] = distance[better], named[better]
    return number, best


def scaled(column: pa.Array, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which lists are vectors of ``size`` finite components, and ``floor(scale * x)`` of those."""
    fits = pc.equal(pc.list_value_length(column), size).fill_null(False)
    flat = pc.cast(column.filter(fits).flatten(), pa.float64()).fill_null(np.nan)
    values = flat.to_numpy(zero_copy_only=False).reshape(-1, size)
    finite = np.isfinite(values).all(1)
    kept = fits.to_numpy(zero_copy_only=False).copy()
    kept[kept] = finite
    return kept, np.clip(np.floor(values[finite] * scale), -LARGEST, LARGEST).astype(np.int64)


def _over_vectors(vectors: DataFrame, size: int, scale: int, work, schema: str) -> DataFrame:
    """``work`` gets an iterator of the kept rows' ids and scaled vectors, and yields record batches."""
    session.ship_package(vectors.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[tuple[pa.Array, np.ndarray]]:
            for batch in batches:
                kept, values = scaled(batch.column(1), size, scale)
                if len(values):
                    yield batch.column(0).filter(pa.array(kept)), values

        return work(parts())

    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(run, schema)


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())


def first_centroids(vectors: DataFrame, count: int, size: int, scale: int, salt: str) -> np.ndarray:
    """The ``count`` vectors whose ids have the smallest SHA-256 behind ``salt``; fewer if there are no more."""

    def work(parts):
        for ids, values in parts:
            yield pa.record_batch([ids, _lists(values)], ["vec_id", "vector"])

    kept = _over_vectors(vectors, size, scale, work, "vec_id long, vector array<bigint>")
    digest = F.sha2(F.concat_ws("", F.lit(salt), F.col("vec_id")), 256)
    rows = kept.orderBy(digest, "vector").limit(count).collect()
    return np.array([r["vector"] for r in rows], np.int64).reshape(-1, size)


def totals(vectors: DataFrame, centroids: np.ndarray, scale: int) -> dict[int, tuple[int, int, list[int]]]:
    """For each centroid that is nearest to some vector: their number, summed distance and component sums.

    Every task adds up its own vectors first, so at most one row per task and centroid is shuffled.
    """
    count, size = centroids.shape

    def work(parts):
        sizes, inertia = np.zeros(count, np.int64), np.zeros(count, np.int64)
        sums = np.zeros((count, size), np.int64)
        for _, values in parts:
            number, distance = nearest(values, centroids)
            for k in np.unique(number):
                mine = number == k
                sizes[k] += mine.sum()
                inertia[k] += distance[mine].sum()
                sums[k] += values[mine].sum(0)
        used = np.flatnonzero(sizes)
        yield pa.record_batch([pa.array(used, pa.int32()), pa.array(sizes[used]), pa.array(inertia[used]),
                               _lists(sums[used])], ["cluster", "n", "inertia", "sums"])

    added = F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(size)])
    rows = (_over_vectors(vectors, size, scale, work, "cluster int, n bigint, inertia bigint, sums array<bigint>")
            .groupBy("cluster").agg(F.sum("n"), F.sum("inertia"), added).collect())
    return {k: (n, inertia, sums) for k, n, inertia, sums in rows}


def fit(vectors: DataFrame, count: int, size: int, rounds: int, scale: int = 256, salt: str = "") -> np.ndarray:
    """Centroids after ``rounds`` rounds of assignment and exact floored means; empty ones stay as they are."""
    centroids = first_centroids(vectors, count, size, scale, salt)
    for _ in range(rounds if len(centroids) else 0):
        for k, (n, _, sums) in totals(vectors, centroids, scale).items():
            centroids[k] = [s // n for s in sums]
    return centroids


def assign(vectors: DataFrame, centroids: np.ndarray, scale: int = 256) -> DataFrame:
    """``vec_id, cluster, distance`` of every vector: its nearest centroid and the squared distance.

    Rows whose ``embedding`` is null, has another number of components than the centroids, or holds a null,
    NaN or infinity are no vectors and give no row; components beyond ``LARGEST`` after scaling count as that.
    Rows that repeat an id are vectors of their own.
    """

    def work(parts):
        for ids, values in parts:
            number, distance = nearest(values, centroids)
            yield pa.record_batch([ids, pa.array(number, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    schema = "vec_id long, cluster int, distance long"
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], schema)
    return _over_vectors(vectors, centroids.shape[1], scale, work, schema)


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty clusters of the 64-component embeddings, with each cluster's inertia and a digest of its centroid."""
    vectors = tables.read_table(spark, tables_dir, "embeddings")
    centroids = fit(vectors, count=40, size=64, rounds=5, salt="2:")
    found = totals(vectors, centroids, 256) if len(centroids) else {}
    all_ = sum(inertia for _, inertia, _ in found.values())
    clusters = spark.createDataFrame(
        [(k, inertia, all_, ",".join(map(str, centroids[k]))) for k, (_, inertia, _) in found.items()],
        "cluster int, cluster_inertia long, inertia long, components string")
    digest: Column = F.sha2("components", 256).alias("centroid_sha256")
    return (assign(vectors, centroids).join(F.broadcast(clusters), "cluster")  # one row per centroid
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest))
