"""Nearest-centroid clustering that measures a vector again only when its cluster may have changed.

For each vector the gap is kept by which its centroid is nearer than the next
one. When centroids move, the gap shrinks by no more than they moved. Each
cluster orders its vectors in a heap by gap, with the movement so far added when
a vector enters; movement later on is then one number per cluster, and only the
vectors at the top whose gap it has used up are taken out and measured exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .exact_topk import scaled, usable
from .staging import stored

#: A block of vectors: ids, components in the smallest integer type that holds them, each cluster's
#: heap (sizes, keys, places in the block), and by how much the block changed the clusters' sums.
_BLOCK = ("ids array<long>, vectors binary, sizes binary, keys binary, members binary, "
          "changes array<long>")
_ASSIGNED = "vec_id long, cluster int, distance long"

#: Share of a distance that rounding may take; a gap within it counts as used up.
_ROUNDING = 1e-12


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors to integer centroids."""
    largest = float(np.abs(x).max(initial=0)) + float(np.abs(centroids).max(initial=0))
    if largest * largest * x.shape[1] >= 2**51:
        return np.stack([((x - c) ** 2).sum(axis=1) for c in centroids], axis=1)
    x, c = x.astype(np.float64), centroids.astype(np.float64)  # exact at this size, and faster
    return ((x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)).astype(np.int64)


class Clusters:
    """The clusters of one block of vectors, each a heap of (gap and movement at entry, place)."""

    def __init__(self, x: np.ndarray, heaps: list[list[tuple[float, int]]]):
        self.x, self.heaps = x, heaps
        self.changes = np.zeros((len(heaps), x.shape[1] + 1), dtype=np.int64)  # last column: how many

    def enter(self, places: np.ndarray, centroids: np.ndarray, moved: np.ndarray) -> None:
        """Put vectors into the cluster of their nearest centroid, of equally near ones the first."""
        x = self.x[places].astype(np.int64)
        squared = squared_distances(x, centroids)
        nearest = squared.argmin(axis=1)
        own = np.sqrt(squared[np.arange(len(x)), nearest])
        squared[np.arange(len(x)), nearest] = np.iinfo(np.int64).max
        other = np.sqrt(squared.min(axis=1))  # without another centroid, further than any
        keys = other - own - _ROUNDING * (other + own) + moved[nearest]
        for cluster, key, place in zip(nearest.tolist(), keys.tolist(), places.tolist(), strict=True):
            heappush(self.heaps[cluster], (key, place))
        np.add.at(self.changes, nearest, np.column_stack([x, np.ones(len(x), np.int64)]))

    def update(self, centroids: np.ndarray, moved: np.ndarray) -> None:
        """Take out the vectors whose gap the movement has used up, and enter them anew."""
        expired = []
        for cluster, heap in enumerate(self.heaps):
            own, limit = [], moved[cluster] * (1 + _ROUNDING)
            while heap and heap[0][0] <= limit:
                own.append(heappop(heap)[1])
            if own:
                x = self.x[own].astype(np.int64)
                self.changes[cluster] -= np.append(x.sum(axis=0), len(own))
                expired += own
        if expired:
            self.enter(np.array(expired), centroids, moved)

    def assigned(self) -> np.ndarray:
        """The cluster of each vector."""
        cluster = np.empty(len(self.x), dtype=np.int64)
        for number, heap in enumerate(self.heaps):
            cluster[[place for _, place in heap]] = number
        return cluster


def _packed(ids: pa.Array, clusters: Clusters) -> pa.RecordBatch:
    entries = [entry for heap in clusters.heaps for entry in heap]
    keys, members = np.array(entries, dtype=np.float64).reshape(-1, 2).T
    columns = [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), clusters.x.tobytes(),
               np.array([len(heap) for heap in clusters.heaps], np.int32).tobytes(), keys.tobytes(),
               members.astype(np.int32).tobytes(), pa.array([clusters.changes.ravel()], pa.list_(pa.int64()))]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array([c]) for c in columns],
                                      ["ids", "vectors", "sizes", "keys", "members", "changes"])


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Array, Clusters]]:
    for batch in batches:
        for row in range(len(batch)):
            ids, vectors, sizes, keys, members = (batch.column(i)[row] for i in range(5))
            vectors, ends = vectors.as_buffer(), np.cumsum(np.frombuffer(sizes.as_buffer(), np.int32))
            x = np.frombuffer(vectors, f"i{vectors.size // (len(ids) * width)}").reshape(-1, width)
            entries = list(zip(np.frombuffer(keys.as_buffer(), np.float64).tolist(),
                               np.frombuffer(members.as_buffer(), np.int32).tolist(), strict=True))
            yield ids.values, Clusters(x, [entries[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)])


def _smallest(x: np.ndarray) -> np.ndarray:
    largest = int(np.abs(x).max(initial=0))
    return x.astype(next(t for t in (np.int8, np.int16, np.int32, np.int64) if largest <= np.iinfo(t).max))


def _total_changes(blocks: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """The change of every cluster's sums and size over all blocks."""
    totals = blocks.select(F.posexplode("changes").alias("at", "change")).groupBy("at").agg(
        F.sum("change").alias("total"))
    changes = np.zeros(shape[0] * shape[1], dtype=np.int64)
    for row in totals.collect():
        changes[row["at"]] = row["total"]
    return changes.reshape(shape)


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors (vec_id, x) whose ids have the smallest hashes under ``seed``, in that order."""
    hashed = vectors.select(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).alias("hash"), "x")
    return np.array([row.x for row in hashed.where(F.col("hash").isNotNull()).orderBy("hash", "x").limit(clusters)
                     .collect()], dtype=np.int64)


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, width: int = 64, scale: int = 64,
                    seed: int = 1) -> DataFrame:
    """Assign vectors to ``clusters`` centroids, moved ``rounds`` times to their vectors' means.

    ``vectors`` has vec_id and embedding; a component c is taken as the integer
    ``floor(scale * c)``. The first centroids are the vectors whose ids have the
    smallest hashes. A round assigns every vector to its nearest centroid, of
    equally near ones the first, and moves each centroid to the floor of its
    vectors' mean; one without vectors stays. Then vectors are assigned once more.
    Returns per vector ``vec_id, cluster, distance`` (squared), ``cluster_inertia,
    inertia`` (distances summed over the cluster and over all) and
    ``centroid_sha256`` (of its centroid's components, joined by commas).

    Vectors that are null, of another length than ``width`` or hold a null or
    non-finite component take no part. Repeated rows each have their own result.
    Rows without vec_id are assigned, but are no first centroid. With fewer vectors
    than ``clusters`` there are fewer centroids, and no vectors give no rows.
    """
    rows = vectors.where(usable(F.col("embedding")) & (F.size("embedding") == width)).select(
        F.col("vec_id").cast("long").alias("vec_id"), scaled(F.col("embedding"), scale).alias("x"))
    centroids = first_centroids(rows, clusters, seed)
    k, moved = len(centroids), np.zeros(len(centroids))
    if not k:
        return rows.sparkSession.createDataFrame(
            [], _ASSIGNED + ", cluster_inertia long, inertia long, centroid_sha256 string")

    def first_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
                block = Clusters(_smallest(x), [[] for _ in range(k)])
                block.enter(np.arange(len(x)), centroids, moved)
                yield _packed(batch.column(0), block)

    def next_round(centroids: np.ndarray, moved: np.ndarray):
        def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, block in _blocks(batches, width):
                block.update(centroids, moved)
                yield _packed(ids, block)
        return update

    def last_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, block in _blocks(batches, width):
            block.update(centroids, moved)
            cluster = block.assigned()
            distance = ((block.x.astype(np.int64) - centroids[cluster]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    totals = np.zeros((k, width + 1), dtype=np.int64)
    blocks = stored(rows.mapInArrow(first_round, _BLOCK), "clusters")
    for number in range(rounds):
        if number:
            blocks = stored(blocks.mapInArrow(next_round(centroids, moved), _BLOCK), "clusters")
        totals = totals + _total_changes(blocks, totals.shape)
        sizes = totals[:, -1:]
        means = np.where(sizes > 0, totals[:, :-1] // np.maximum(sizes, 1), centroids)
        steps = np.sqrt(((means - centroids).astype(np.float64) ** 2).sum(axis=1)) * (1 + _ROUNDING)
        others = np.array([np.delete(steps, i).max(initial=0.0) for i in range(k)])
        centroids, moved = means, moved + steps + others
    assigned = stored(blocks.mapInArrow(last_round, _ASSIGNED), "assigned")
    return _described(assigned, centroids)


def _described(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Each vector with its cluster's and the whole inertia, and its centroid's hash."""
    sums = dict(map(tuple, assigned.groupBy("cluster").agg(F.sum("distance")).collect()))  # a row per cluster
    of_cluster = assigned.sparkSession.createDataFrame(
        [(i, own, sum(sums.values()), hashlib.sha256(",".join(map(str, centroids[i].tolist())).encode()).hexdigest())
         for i, own in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(of_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
