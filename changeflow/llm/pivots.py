"""Near duplicates among embeddings, found through a pivot-permutation index.

A vector is described by its nearest pivots, a few reference points. Vectors at a small angle
have much the same nearest pivots, so candidates are pairs that share at least ``SHARED`` of
them; their cosine is then computed exactly. Each pivot has an inverted list of the vectors that
it describes. A vector enters only its first lists in pivot order, as many as make sure that a
pair sharing enough pivots meets in at least one, and a pair is counted in the first such list.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.common import stored
from changeflow.llm.components import components
from changeflow.llm.vectors import matrices
from changeflow.plans.tables import table
from changeflow.session import ship_package

LEAST_COSINE = 0.93
PIVOTS = 64              # at least; their number grows with the root of the number of vectors
NEAREST = 4              # pivots that describe a vector; one more for each fourfold of PIVOTS
SHARED = 2               # of these, for two vectors to be compared
SAMPLE_PER_PIVOT = 16    # vectors, chosen by hash, that pivots are picked from
BLOCK = 2_048            # vectors of a list that one task compares with as many others
_PAIRS_AT_ONCE = 1 << 16


def _unit(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision; a row of zeros stays."""
    matrix = matrix.astype(float)
    matrix /= np.maximum(np.abs(matrix).max(axis=1, keepdims=True), np.finfo(float).tiny)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny)


def spread_points(points: np.ndarray, most: int) -> np.ndarray:
    """At most ``most`` of the points, each picked for its distance from those before it."""
    chosen, far = [], np.full(len(points), 4.0)
    while len(chosen) < min(most, len(points)):
        chosen.append(int(far.argmax()))
        far = np.minimum(far, 2 - 2 * points @ points[chosen[-1]])
    return points[chosen]


def pick_pivots(vectors: DataFrame, most: int) -> dict[int, np.ndarray]:
    """Pivots for each length of vector, from a sample chosen by the hash of ``vec_id``."""
    sample = (vectors.where("embedding IS NOT NULL").select(
        F.xxhash64("vec_id", "embedding").alias("place"), "embedding")
        .orderBy("place").limit(SAMPLE_PER_PIVOT * most).toArrow())
    points: dict[int, list] = {}
    for chunk in sample.column("embedding").chunks:
        for _, matrix in matrices(chunk):
            points.setdefault(matrix.shape[1], []).append(_unit(matrix))
    return {length: spread_points(np.concatenate(p), most) for length, p in points.items()}


class _Index:
    """Describes the usable vectors of Arrow batches by their nearest pivots."""

    def __init__(self, pivots: dict[int, np.ndarray], nearest: int):
        self.pivots, self.nearest = pivots, nearest

    def describe(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        """Row numbers, components, keys, labels and pivots (in ascending order)."""
        labels = batch.column("label_text")
        for rows, matrix in matrices(batch.column("embedding")):
            some = (matrix != 0).any(axis=1) & np.asarray(labels.take(pa.array(rows)).is_valid())
            rows, matrix = rows[some], matrix[some]
            if matrix.dtype != np.float32:
                matrix = matrix.astype(np.float64)
            names = labels.take(pa.array(rows)).to_pylist()
            keys = [xxhash.xxh3_128_digest(v.tobytes() + name.encode("utf-8", "surrogatepass"))
                    for v, name in zip(matrix, names)]
            points = self.pivots.get(matrix.shape[1], ())
            if len(points) > self.nearest:
                far = -(_unit(matrix) @ points.T)
                lists = np.sort(np.argpartition(far, self.nearest, axis=1)[:, :self.nearest], axis=1)
            else:  # a length that is rare or missing in the sample has one list for each label
                lists = np.tile(np.arange(SHARED), (len(rows), 1))
            yield rows, matrix, keys, names, lists.astype(np.int32)

    def keys(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every row's vec_id and, if its vector can have links, its key and lists."""
        for batch in batches:
            ids = batch.column("vec_id")
            left = np.ones(batch.num_rows, bool)
            for rows, matrix, keys, names, lists in self.describe(batch):
                left[rows] = False
                yield self._rows([ids.take(pa.array(rows)), keys, names, [matrix.shape[1]] * len(rows),
                                  lists.tolist()], ids.type)
            rest = ids.filter(pa.array(left))
            yield self._rows([rest, *[[None] * len(rest)] * 4], ids.type)

    @staticmethod
    def _rows(columns: list, id_type: pa.DataType) -> pa.RecordBatch:
        types = [id_type, pa.binary(), pa.string(), pa.int32(), pa.list_(pa.int32())]
        return pa.RecordBatch.from_arrays(
            [c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, types)],
            ["vec_id", "key", "label", "length", "pivots"])

    def postings(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each different vector of a batch with its components and its number of rows."""
        for batch in batches:
            for _, matrix, keys, names, lists in self.describe(batch):
                _, once, copies = np.unique(np.array(keys, "V16"), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([keys[i] for i in once], pa.binary()),
                     pa.array([names[i] for i in once], pa.string()),
                     pa.array([matrix.shape[1]] * len(once), pa.int32()),
                     pa.array(lists[once].tolist(), pa.list_(pa.int32())), pa.array(copies, pa.int64()),
                     pa.array([matrix[i].tobytes() for i in once], pa.binary())],
                    ["key", "label", "length", "pivots", "copies", "vector"])


def _smallest_reachable(n: int, links: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    root = np.arange(n)
    while True:
        before = root
        root = root.copy()
        for u, v in links:
            least = np.minimum(root[u], root[v])
            np.minimum.at(root, u, least)
            np.minimum.at(root, v, least)
        root = root[root]
        if np.array_equal(before, root):
            return root


def linked_in_list(pivot: int, lists: np.ndarray, blocks: np.ndarray, copies: np.ndarray,
                   unit: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links among the different vectors of one inverted list, or between two blocks of it.

    Returns how many rows each vector links to and the smallest number reachable from each.
    Pairs that have met in an earlier list are not counted again.
    """
    n, across = len(lists), len(np.unique(blocks)) > 1
    entered = lists[:, :lists.shape[1] - SHARED + 1]
    count, links = np.zeros(n), []
    for a in range(0, n, 512):
        b = min(n, a + 512)
        shared = np.zeros((b - a, n - a), np.int8)
        for mine in lists[a:b].T:
            for other in lists[a:].T:
                shared += mine[:, None] == other
        retrieved = np.triu(shared >= SHARED, 1)
        if across:
            retrieved &= blocks[a:b, None] != blocks[a:]
        left, right = np.nonzero(retrieved)
        for s in range(0, len(left), _PAIRS_AT_ONCE):
            u, v = left[s:s + _PAIRS_AT_ONCE] + a, right[s:s + _PAIRS_AT_ONCE] + a
            near = np.einsum("ij,ij->i", unit[u], unit[v]) >= least
            u, v = u[near], v[near]
            links.append((u, v))
            same = entered[u][:, :, None] == entered[v][:, None, :]
            new = ~(same & (entered[u] < pivot)[:, :, None]).any(axis=(1, 2))
            count += np.bincount(u[new], copies[v[new]], n) + np.bincount(v[new], copies[u[new]], n)
    return count.astype(np.int64), _smallest_reachable(n, links)


def _links(postings: DataFrame, least: float) -> DataFrame:
    """Number of linked rows, and a linked key to form components, for each key and list."""
    def run(group: tuple, rows: pa.Table) -> pa.Table:
        keys, once, at = np.unique(np.array(rows["key"].to_pylist(), "V16"), return_index=True,
                                   return_inverse=True)
        rows = rows.combine_chunks()
        copies = np.bincount(at, rows["copies"].to_numpy())
        rows = rows.take(pa.array(once))
        data, length = b"".join(rows["vector"].to_pylist()), group[1].as_py()
        single = len(data) == 4 * length * len(keys)
        unit = _unit(np.frombuffer(data, np.float32 if single else np.float64).reshape(-1, length))
        count, root = linked_in_list(group[2].as_py(), np.array(rows["pivots"].to_pylist()),
                                     rows["block"].to_numpy(), copies, unit, least)
        some = np.flatnonzero((count > 0) | (root != np.arange(len(keys))))
        names = rows["key"].to_pylist()
        return pa.table({"key": pa.array([names[i] for i in some], pa.binary()),
                         "links": pa.array(count[some], pa.int64()),
                         "root": pa.array([names[i] for i in root[some]], pa.binary())})

    return (postings.groupBy("label", "length", "pivot", "low", "high")
            .applyInArrow(run, "key binary, links bigint, root binary"))


def near_vectors(embeddings: DataFrame, least: float = LEAST_COSINE,
                 pivots: int | None = None) -> DataFrame:
    """Links between vectors with equal labels and a cosine of at least ``least``.

    Returns one row per row: vec_id, n_links (other rows linked directly), component_id (the
    smallest vec_id reachable over links, its own included) and kept (whether that is its own).
    Of all pairs at a cosine of 0.93 about 95% are found, of those at 0.97 over 99%; no pair below
    ``least`` is linked. Equal vectors always link. Vectors that are NULL or zero, hold NULL or
    infinite components or have no label link with nothing, nor do vectors of different lengths.
    Repeated rows each count. Rows without vec_id take part, but name a component only if none in
    it has an id. An empty table gives an empty result.

    Only a vector's first lists get its components. Long lists are cut into blocks, of which one
    task compares two; copies are merged before they are sent and never compared with each other.
    """
    ship_package(embeddings.sparkSession)
    rows = embeddings.select("vec_id", "embedding", F.col("label").cast("string").alias("label_text"))
    most = pivots or max(PIVOTS, isqrt(rows.count()) // 8)
    nearest = NEAREST + max(0, int(log(most / PIVOTS, 4)))
    index = _Index(pick_pivots(rows, most), nearest)
    described = stored(rows.mapInArrow(
        index.keys, f"vec_id {dict(rows.dtypes)['vec_id']}, key binary, label string, length int, "
        "pivots array<int>"), "described_vectors")
    entered = F.explode(F.slice("pivots", 1, F.size("pivots") - (SHARED - 1))).alias("pivot")
    classes = stored(described.where("key IS NOT NULL").groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.min("vec_id").alias("first_id"),
        *[F.first(c).alias(c) for c in ("label", "length", "pivots")]), "distinct_vectors")
    lists = ["label", "length", "pivot"]
    long = stored(classes.select("label", "length", entered).groupBy(lists).count()
                  .where(F.col("count") > BLOCK)
                  .select(*lists, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")), "long_lists")
    blocks = F.coalesce("blocks", F.lit(1))
    posted = (rows.mapInArrow(index.postings, "key binary, label string, length int, "
                              "pivots array<int>, copies bigint, vector binary")
              .select("*", entered).join(long, lists, "left")
              .withColumn("block", F.pmod(F.xxhash64("key"), blocks).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
              .select(*lists, "key", "pivots", "copies", "vector", "block",
                      F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    found = stored(_links(posted, least), "vector_links")
    roots = components(found.select(F.col("key").alias("u"), F.col("root").alias("v")))
    linked = found.groupBy("key").agg(F.sum("links").alias("links"))
    named = stored(classes.select("key", "n", "first_id").join(linked, "key", "left")
                   .join(roots.withColumnRenamed("root", "component"),
                         F.col("key") == F.col("node"), "left")
                   .select("key", "first_id", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                           F.coalesce("component", "key").alias("component")), "vector_components")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_key = stored(named.join(smallest, "component").select("key", "n_links", "component_id"),
                    "linked_vectors")
    return (described.select("vec_id", "key").join(by_key, "key", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.when(F.col("n_links").isNull(), F.col("vec_id"))
                    .otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def embedding_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near duplicates among the embeddings of each label."""
    return near_vectors(table(spark, base_dir, "embeddings"))
