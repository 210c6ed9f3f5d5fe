"""Clustering of embeddings around centroids, in exact integer arithmetic.

The nearest centroid is found by the equal-average equal-variance search: centroids are sorted
by the mean of their components and scanned outward from the vector's own mean. A vector's and a
centroid's distance is never less than what their means and their deviations from the mean
differ by, so most centroids are rejected by two numbers and the scan ends early.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.common import stored
from changeflow.llm.vectors import matrices
from changeflow.plans.tables import table
from changeflow.session import ship_package

DIMENSIONS = 64
CLUSTERS = 40
ROUNDS = 5
SEED = 2
SCALE = 256
LARGEST = 1 << 27     # of a scaled component; distances of larger ones would not fit a long
_FAR = np.iinfo(np.int64).max


class CentroidSearch:
    """Finds the nearest of some integer centroids; of equally near ones, that first in order."""

    def __init__(self, centroids: np.ndarray):
        sums = centroids.sum(axis=1)
        self.number = np.argsort(sums, kind="stable")
        self.sums, self.sorted = sums[self.number], centroids[self.number]
        self.spread = _spread(self.sorted)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's centroid and their exact squared distance."""
        n, dims = vectors.shape
        sums, spread = vectors.sum(axis=1, dtype=np.int64), _spread(vectors)
        best, cluster = np.full(n, _FAR), np.full(n, -1)
        right = np.searchsorted(self.sums, sums)
        left = right - 1
        active = np.arange(n)
        for _ in range(len(self.sums)):
            # The unscanned centroid on either side whose mean is nearer.
            lo, hi, own = left[active], right[active], sums[active]
            to_left = np.where(lo >= 0, own - self.sums[np.maximum(lo, 0)], _FAR)
            to_right = np.where(hi < len(self.sums),
                                self.sums[np.minimum(hi, len(self.sums) - 1)] - own, _FAR)
            take_left = to_left <= to_right
            at = np.where(take_left, lo, hi)
            left[active], right[active] = lo - take_left, hi + ~take_left
            by_mean = np.minimum(to_left, to_right).astype(float) ** 2 / dims * (1 - 1e-12)
            go_on = by_mean <= best[active]
            active, at, by_mean = active[go_on], at[go_on], by_mean[go_on]
            if not len(active):
                break
            here, there = spread[active], self.spread[at]
            gap = np.maximum(np.abs(here - there) - 1e-9 * (here + there), 0)
            near = by_mean + gap ** 2 * (1 - 1e-12) <= best[active]
            rows, at = active[near], at[near]
            distance = ((vectors[rows] - self.sorted[at]) ** 2).sum(axis=1)
            number = self.number[at]
            better = (distance < best[rows]) | ((distance == best[rows]) & (number < cluster[rows]))
            best[rows[better]], cluster[rows[better]] = distance[better], number[better]
        return cluster, best


def _spread(vectors: np.ndarray) -> np.ndarray:
    """The length of each vector's deviation from its own mean."""
    return np.linalg.norm(vectors - vectors.mean(axis=1, keepdims=True), axis=1)


def _scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, matrix in matrices(batch.column("embedding")):
            if matrix.shape[1] != DIMENSIONS:
                continue
            whole = np.clip(np.floor(SCALE * matrix.astype(float)), -LARGEST, LARGEST)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(rows)),
                 pa.array([v.tobytes() for v in whole.astype("<i4")], pa.binary())],
                ["vec_id", "vector"])


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").astype(np.int64).reshape(-1, DIMENSIONS)


def _group_sums(vectors: DataFrame, centroids: np.ndarray) -> list:
    """Number of vectors and sum of each component for every non-empty cluster."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = CentroidSearch(centroids)
        for batch in batches:
            if not batch.num_rows:
                continue
            matrix = _matrix(batch.column("vector"))
            cluster, _ = search.nearest(matrix)
            found = np.unique(cluster)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.int32()), pa.array([(cluster == c).sum() for c in found], pa.int64()),
                 pa.array([matrix[cluster == c].sum(axis=0).tolist() for c in found],
                          pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    parts = vectors.select("vector").mapInArrow(run, "cluster int, n bigint, sums array<bigint>")
    return parts.groupBy("cluster").agg(F.sum("n").alias("n"), *[
        F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(f"s{i}") for i in range(DIMENSIONS)
    ]).collect()


def clusters(embeddings: DataFrame, k: int = CLUSTERS, rounds: int = ROUNDS,
             seed: int = SEED) -> DataFrame:
    """The cluster of every vector of 64 finite components, each scaled to floor(256 * x).

    The first centroids are the ``k`` vectors whose vec_id has the smallest hash. In each round
    all vectors are assigned and each centroid moves to the exact floor of its vectors' mean; one
    without vectors stays. Only one row per cluster and batch leaves a task.

    Returns vec_id, cluster, distance (squared, to the last centroids), cluster_inertia, inertia
    (sums of distances) and centroid_sha256. Other vectors are left out. Rows without vec_id are
    assigned but start no centroid; repeated rows each count. With fewer than ``k`` vectors there
    are as many clusters as vectors with an id; if there are none, the result is empty. Scaled
    components beyond 2^27 count as 2^27, and sums beyond the largest long as that.
    """
    ship_package(embeddings.sparkSession)
    kind = dict(embeddings.dtypes)["vec_id"]
    vectors = stored(embeddings.select("vec_id", "embedding").mapInArrow(
        _scaled, f"vec_id {kind}, vector binary"), "scaled_vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = (vectors.where("vec_id IS NOT NULL").select(order.alias("place"), "vector")
             .orderBy("place", "vector").limit(k).collect())
    centroids = np.array([np.frombuffer(r["vector"], "<i4") for r in first],
                         np.int64).reshape(-1, DIMENSIONS)
    for _ in range(rounds if len(centroids) else 0):
        for r in _group_sums(vectors, centroids):
            centroids[r["cluster"]] = [int(r[f"s{i}"]) // r["n"] for i in range(DIMENSIONS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = CentroidSearch(centroids)
        for batch in batches:
            if batch.num_rows and len(centroids):
                cluster, distance = search.nearest(_matrix(batch.column("vector")))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)],
                    ["vec_id", "cluster", "distance"])

    assigned = stored(vectors.mapInArrow(run, f"vec_id {kind}, cluster int, distance bigint"),
                      "clusters")
    total = F.sum(F.col("distance").cast("decimal(38,0)"))
    sizes = {r["cluster"]: int(r["inertia"]) for r in
             assigned.groupBy("cluster").agg(total.alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    most = int(_FAR)
    rows = [(c, min(n, most), min(sum(sizes.values()), most), digests[c]) for c, n in sizes.items()]
    summary = embeddings.sparkSession.createDataFrame(
        rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cluster of every embedding and how well it fits."""
    return clusters(table(spark, base_dir, "embeddings"))
