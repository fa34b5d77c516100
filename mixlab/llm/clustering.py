"""Clusters of vectors around centroids, with the nearest centroid found by the threshold algorithm.

Every dimension has a list of the centroids sorted by their coordinate. From a vector's own
value the lists are walked outwards, nearest coordinate first, one step in all dimensions at
a time. A centroid's exact distance is taken when it is first met. One that has not been met
lies at least as far away as the frontiers together, so the walk stops when the sum of the
squared frontier distances exceeds the best distance. It has to exceed it strictly, so that
equally near centroids are all met and the one with the smallest number wins.

Vectors of another length, or with a missing or non-finite component, are left out. Components are
whole numbers after scaling, held within ``LIMIT`` so that squared distances fit 64 bits.
With fewer vectors than centroids, each vector is one. Repeated rows count as often as they
occur. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixlab.llm.tables import stored

LIMIT = 2**27
#: Vectors walked at once; a step works on an array of these by the dimensions.
AT_ONCE = 2048


class SortedLists:
    """Centroids (rows) and, for each dimension, their order by coordinate."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable").T
        self.coordinates = np.take_along_axis(centroids.T, self.order, axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's nearest centroid and its squared distance."""
        parts = [self._walk(vectors[start : start + AT_ONCE]) for start in range(0, len(vectors), AT_ONCE)]
        return tuple(np.concatenate(p) for p in zip(*parts)) if parts else (np.zeros(0, int), np.zeros(0, int))

    def _walk(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        count, width = self.centroids.shape
        far = np.int64(4 * LIMIT)
        # Beyond either end of a list lies a coordinate that is never nearest.
        padded = np.concatenate([np.full((width, 1), -far), self.coordinates, np.full((width, 1), far)], axis=1)
        right = np.stack([np.searchsorted(c, v) for c, v in zip(self.coordinates, vectors.T)], axis=1) + 1
        left = right - 1
        dims = np.arange(width)
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        chosen = np.zeros(len(vectors), np.int64)
        met = np.zeros((len(vectors), count), bool)
        walking = np.arange(len(vectors))
        for _ in range(count):
            own = vectors[walking]
            below, above = own - padded[dims, left[walking]], padded[dims, right[walking]] - own
            lower = below <= above
            frontier = np.minimum(below, above)
            place = np.where(lower, left[walking], right[walking]) - 1
            left[walking] -= lower
            right[walking] += ~lower
            new = np.zeros((len(walking), count), bool)
            new[np.arange(len(walking))[:, None], self.order[dims, place]] = True
            new &= ~met[walking]
            met[walking] |= new
            row, centroid = np.nonzero(new)
            distance = np.full((len(walking), count), np.iinfo(np.int64).max)
            distance[row, centroid] = ((own[row] - self.centroids[centroid]) ** 2).sum(axis=1)
            # The first of equal distances has the smallest number; one met earlier may have a smaller one.
            nearest = distance.argmin(axis=1)
            found = distance[np.arange(len(walking)), nearest]
            better = (found < best[walking]) | ((found == best[walking]) & (nearest < chosen[walking]))
            best[walking] = np.where(better, found, best[walking])
            chosen[walking] = np.where(better, nearest, chosen[walking])
            walking = walking[(frontier**2).sum(axis=1) <= best[walking]]
            if not len(walking):
                break
        return chosen, best


def whole_vectors(batch: pa.RecordBatch, width: int, scale: float) -> tuple[pa.Array, np.ndarray]:
    """Ids and scaled vectors (64-bit integers) of the usable rows of a batch (id, vector)."""
    lists = batch.column(1)
    kept = np.asarray(lists.value_lengths().fill_null(-1)) == width
    values = lists.filter(pa.array(kept)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, width)
    finite = np.isfinite(values).all(axis=1)
    kept[np.flatnonzero(kept)[~finite]] = False
    scaled = np.clip(np.floor(values[finite] * scale), -LIMIT, LIMIT).astype(np.int64)
    return batch.column(0).filter(pa.array(kept)), scaled


def first_centroids(vectors: DataFrame, count: int, seed: int, width: int, scale: float) -> np.ndarray:
    """The usable vectors whose seeded ids have the smallest digests."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: list[tuple] = []
        for batch in batches:
            ids, values = whole_vectors(batch, width, scale)
            least += [(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest(), v.tolist()) for i, v in zip(ids.to_pylist(), values)]
            least = sorted(least)[:count]
        yield pa.RecordBatch.from_pydict({"digest": pa.array([d for d, _ in least], pa.string()), "v": pa.array([v for _, v in least], pa.list_(pa.int64()))})

    chosen = vectors.mapInArrow(run, "digest string, v array<long>").orderBy("digest", "v").limit(count).collect()
    return np.array([r["v"] for r in chosen], np.int64).reshape(-1, width)


def moved(vectors: DataFrame, centroids: np.ndarray, scale: float) -> np.ndarray:
    """Each centroid at the mean of the vectors nearest to it, rounded down; empty ones stay."""
    width = centroids.shape[1]
    lists = SortedLists(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            _, values = whole_vectors(batch, width, scale)
            cluster, _ = lists.nearest(values)
            # Exact: an Arrow batch's sums stay far below 2**53.
            sums += ((cluster == np.arange(len(centroids))[:, None]).astype(float) @ values).astype(np.int64)
            sizes += np.bincount(cluster, minlength=len(centroids))
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(len(centroids)), "n": sizes, "sums": pa.array(sums.tolist(), pa.list_(pa.int64()))})

    # A list of the tasks' sums per centroid would grow with the tasks; they are added by Spark.
    parts = vectors.mapInArrow(run, "cluster long, n long, sums array<long>")
    added = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[d].cast("decimal(38,0)")) for d in range(width)]).alias("sums"))
    out = centroids.copy()
    for r in added.filter("n > 0").collect():
        out[r["cluster"]] = [int(s) // r["n"] for s in r["sums"]]
    return out


def cluster_vectors(
    table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", width: int = 64, count: int = 16, rounds: int = 3, scale: float = 64.0, seed: int = 1
) -> DataFrame:
    """Per usable vector: its cluster, squared distance, the inertia of the cluster and of all, and the centroid's digest."""
    vectors = table.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"))
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, cluster int, distance long"
    centroids = first_centroids(vectors, count, seed, width, scale)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(vectors, centroids, scale)
    lists = SortedLists(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, values = whole_vectors(batch, width, scale)
            cluster, distance = lists.nearest(values)
            yield pa.RecordBatch.from_pydict({"vec_id": ids, "cluster": cluster.astype(np.int32), "distance": distance})

    assigned = stored(vectors.mapInArrow(run, schema), "clusters")
    inertia = {r["cluster"]: r["d"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(k, d, sum(inertia.values()), digests[k]) for k, d in inertia.items()]
    # One row per centroid.
    clusters = table.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
