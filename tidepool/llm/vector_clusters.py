"""Group vectors around centroids, and look at most of them through codes of a few bits only.

Components are whole numbers, so sums, distances and centroids are exact.  Each dimension
is divided into sixteen cells with about equally many vectors, and a vector's code names
its cells, two of them in a byte.  For a set of centroids, one table for each byte tells
how near and how far any vector with it can be from each centroid in these two dimensions.
Added up, they give an interval for the distance to each centroid.  The full vector is
read only where the intervals overlap.

A round needs the sums of its clusters.  They are kept from the round before and changed
by the vectors that moved, the only others that are read in full.  Tasks find out who moved
from the two sets of centroids, so rounds write nothing and a lost task can be repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import cut_lineage, output_path, ship_package
from tidepool.sources.tables import read_table

N_CLUSTERS, ROUNDS = 8, 10
#: A component ``x`` becomes the whole number below ``SCALE * x``; LIMIT keeps squared distances within 64 bits.
SCALE, LIMIT = 1024, 1 << 27
CELLS = 16


def whole_vectors(vectors: DataFrame, vector_id: str, vector: str, dimensions: int) -> DataFrame:
    """``id`` and ``numbers`` of the vectors that have ``dimensions`` components, none of them null, NaN or infinite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where((F.size(vector) == dimensions) & finite).select(
        F.col(vector_id).alias("id"), F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)).alias("numbers"))


def cell_edges(numbers: DataFrame, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest number of each cell (columns) of each dimension (rows), over all vectors."""
    shares = F.array(*[F.lit(i / CELLS) for i in range(1, CELLS)])
    of_each = [F.struct(F.min(x), F.max(x), F.percentile_approx(x, shares, 1000))
               for x in (F.col("numbers")[i] for i in range(dimensions))]
    rows = numbers.agg(F.array(*of_each)).first()[0]
    if max(max(-low, high) for low, high, _ in rows) >= LIMIT:
        raise ValueError(f"components must lie within {LIMIT // SCALE} of 0")
    inner = np.array([edges for _, _, edges in rows])
    return np.column_stack([[r[0] for r in rows], inner]), np.column_stack([inner - 1, [r[1] for r in rows]])


def codes_of(numbers: np.ndarray, low: np.ndarray) -> np.ndarray:
    """The codes of vectors (rows), each byte with the cells of two dimensions."""
    cells = np.column_stack([np.searchsorted(edges[1:], column, "right") for edges, column in zip(low, numbers.T)])
    if cells.shape[1] % 2:
        cells = np.column_stack([cells, np.zeros(len(cells), np.int64)])
    return (cells[:, ::2] | cells[:, 1::2] << 4).astype(np.uint8)


def distance_tables(centroids: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each byte of a code and each of its values: least squared distance to each centroid, then the greatest."""
    below, above = low[:, :, None] - centroids.T[:, None, :], centroids.T[:, None, :] - high[:, :, None]
    least = np.maximum(np.maximum(below, above), 0) ** 2
    greatest = np.maximum(np.abs(below), np.abs(above)) ** 2
    both = np.concatenate([least, greatest], axis=2)
    if len(both) % 2:
        both = np.concatenate([both, np.zeros_like(both[:1])])
    return (both[::2, None, :, :] + both[1::2, :, None, :]).reshape(len(both) // 2, CELLS * CELLS, -1)


def distances(numbers: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each vector (row) to each centroid (column)."""
    return np.stack([((numbers - c) ** 2).sum(axis=1) for c in centroids], axis=1)


class Vectors:
    """A batch of stored vectors: codes in memory, full vectors read on demand."""

    def __init__(self, batch: pa.RecordBatch, dimensions: int):
        self._full, self._dimensions, self.n = batch.column("full"), dimensions, len(batch)
        self.codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(self.n, -1)

    def full(self, rows: np.ndarray) -> np.ndarray:
        stored = b"".join(self._full.take(pa.array(rows)).to_pylist())
        return np.frombuffer(stored, "<i4").reshape(-1, self._dimensions).astype(np.int64)

    def nearest(self, centroids: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Number of each vector's nearest centroid, the first of equally near ones."""
        reach = np.zeros((self.n, tables.shape[2]), np.int64)
        for table, byte in zip(tables, self.codes.T):
            reach += table[byte]
        least, greatest = reach[:, :len(centroids)], reach[:, len(centroids):]
        possible = least <= greatest.min(axis=1, keepdims=True)
        found, unclear = possible.argmax(axis=1), np.flatnonzero(possible.sum(axis=1) > 1)
        found[unclear] = distances(self.full(unclear), centroids).argmin(axis=1)
        return found


def _store(numbers: DataFrame, low: np.ndarray, path: str) -> None:
    """Write ``id``, ``code`` and ``full`` (32-bit integers) of all vectors to ``path``."""
    id_type = numbers.schema["id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("numbers").flatten().to_numpy().reshape(len(batch), -1)
            columns = [pa.array([r.tobytes() for r in part], pa.binary()) for part in (codes_of(rows, low), rows.astype("<i4"))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], names=["id", "code", "full"])

    numbers.mapInArrow(encode, f"id {id_type}, code binary, full binary").write.parquet(path)


def _moved(stored: DataFrame, before: np.ndarray | None, now: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """By how much each cluster's sums (and in the last column, its size) change from centroids ``before`` to ``now``."""
    k, dimensions = now.shape
    tables = [None if c is None else distance_tables(c, low, high) for c in (before, now)]

    def changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, dimensions + 1), np.int64)
        for batch in batches:
            vectors = Vectors(batch, dimensions)
            new = vectors.nearest(now, tables[1])
            old = np.full(vectors.n, -1) if before is None else vectors.nearest(before, tables[0])
            rows = np.flatnonzero(new != old)
            full = np.column_stack([vectors.full(rows), np.ones(len(rows), np.int64)])
            for c in range(k):
                total[c] += full[new[rows] == c].sum(axis=0) - full[old[rows] == c].sum(axis=0)
        cluster, place = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(a.ravel()) for a in (cluster, place, total)], names=["cluster", "place", "change"])

    summed = stored.select("code", "full").mapInArrow(changes, "cluster long, place long, change long") \
        .groupBy("cluster", "place").agg(F.sum(F.col("change").cast("decimal(38,0)")).alias("change")).collect()
    out = np.zeros((k, dimensions + 1), object)
    for cluster, place, change in summed:
        out[cluster, place] = int(change)
    return out


def cluster_vectors(vectors: DataFrame, vector_id: str, vector: str, dimensions: int, n_clusters: int = N_CLUSTERS,
                    rounds: int = ROUNDS, seed: int = 3) -> DataFrame:
    """The cluster of each of ``vectors``, after ``rounds`` rounds of moving ``n_clusters`` centroids to their clusters' means.

    The first centroids are the vectors whose ids have the smallest hashes with ``seed``;
    vectors without an id come last there.  A vector belongs to the nearest centroid, the
    first of equally near ones.  A centroid without vectors stays where it is.

    Gives ``vector_id``, ``cluster``, ``distance`` (squared, of vectors times SCALE), its sums
    ``cluster_inertia`` and ``inertia`` over the cluster and over all, and ``centroid``.
    Vectors of another length and those with nulls, NaN or infinite components are left
    out; with none left the result is empty, and with fewer than ``n_clusters`` each one
    is a first centroid.  Repeated vectors count each time.  Components must lie within
    131,072 of 0.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    id_type = vectors.schema[vector_id].dataType.simpleString()
    schema = f"`{vector_id}` {id_type}, cluster int, distance long"
    numbers = whole_vectors(vectors, vector_id, vector, dimensions)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    centroids = np.array([r.numbers for r in numbers.orderBy(order.asc_nulls_last(), "numbers").limit(n_clusters).collect()], np.int64)
    if not len(centroids):
        return spark.createDataFrame([], f"{schema}, cluster_inertia long, inertia long, centroid array<long>")

    low, high = cell_edges(numbers, dimensions)
    path = output_path(spark, "vector-codes")
    _store(numbers, low, path)
    stored = spark.read.parquet(path)
    before, sums = None, 0
    for _ in range(rounds):
        sums = sums + _moved(stored, before, centroids, low, high)
        before = centroids
        centroids = np.array([[int(x) // int(s[-1]) for x in s[:-1]] if s[-1] else c for s, c in zip(sums, centroids)], np.int64)

    tables = distance_tables(centroids, low, high)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of_batch = Vectors(batch, dimensions)
            cluster = of_batch.nearest(centroids, tables)
            distance = ((of_batch.full(np.arange(of_batch.n)) - centroids[cluster]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             names=[vector_id, "cluster", "distance"])

    assigned = cut_lineage(stored.mapInArrow(assign, schema))
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    described = spark.createDataFrame([(c, inertia.get(c), sum(inertia.values()), centroids[c].tolist()) for c in range(len(centroids))],
                                      "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(described), "cluster").select(vector_id, "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster of each embedding, its squared distance, the sums of these distances, and a digest of the centroid."""
    clusters = cluster_vectors(read_table(spark, sf_dir, "embeddings"), "vec_id", "embedding", 64)
    return clusters.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                           F.sha2(F.array_join("centroid", ",").cast("binary"), 256).alias("centroid_sha256"))
