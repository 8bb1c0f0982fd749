"""Clusters of vectors against a plain restatement, and their codes against all distances."""

import hashlib
import math

import numpy as np
import pytest

from tidepool.llm import vector_clusters as vc
from tidepool.sources.tables import read_table


def plain_clusters(rows, dimensions, n_clusters=8, rounds=10):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:n_clusters]
    centroids, points = [v for _, v in first], np.array([v for _, v in kept], object)

    def assigned():
        d = np.stack([((points - np.array(c, object)) ** 2).sum(axis=1) for c in centroids], axis=1).astype(np.int64)
        return d.argmin(axis=1), d.min(axis=1)

    for _ in range(rounds):
        cluster, _ = assigned()
        for c in range(len(centroids)):
            own = points[cluster == c]
            if len(own):
                centroids[c] = [sum(x) // len(own) for x in own.T.tolist()]
    cluster, distance = assigned()
    return sorted((str(i), int(c), int(d), int(distance[cluster == c].sum()), int(distance.sum()), centroids[c])
                  for (i, _), c, d in zip(kept, cluster, distance))


def result(df):
    return sorted((str(r[0]), *r[1:]) for r in df.collect())


def test_odd_vectors(spark):
    rng = np.random.default_rng(6)
    rows = [(i, (rng.normal(size=5) + 3 * (i % 4)).tolist()) for i in range(400)]
    # Made-up faulty vectors: missing, short, long, with nulls and with numbers that are not finite.
    rows += [(1000, None), (1001, []), (1002, [1.0] * 4), (1003, [1.0] * 6), (1004, [1.0, None, 1.0, 1.0, 1.0]),
             (1005, [math.nan] * 5), (1006, [math.inf, 0.0, 0.0, 0.0, 0.0]), (None, [0.5] * 5), (7, rows[7][1]), (7, [9.0] * 5), (8, [-90_000.0] * 5)]
    df = spark.createDataFrame([(i, v, "kept", 1) for i, v in rows], "key long, v array<double>, cluster string, id int")
    assert result(vc.cluster_vectors(df, "key", "v", 5)) == plain_clusters(rows, 5)
    few = df.where("key in (3, 4, 1001)")
    assert result(vc.cluster_vectors(few, "key", "v", 5)) == plain_clusters(rows[3:5], 5)
    assert vc.cluster_vectors(df.limit(0), "key", "v", 5).count() == 0
    same = spark.createDataFrame([(i % 9, rows[3][1]) for i in range(50)], "key long, v array<double>")
    assert {r.distance for r in vc.cluster_vectors(same, "key", "v", 5).collect()} == {0}
    with pytest.raises(ValueError):
        vc.cluster_vectors(spark.createDataFrame([(1, [2e5])], "key long, v array<double>"), "key", "v", 1)


def test_embeddings(spark, sf01):
    df = read_table(spark, sf01, "embeddings")
    rows = [tuple(r) for r in df.select("vec_id", "embedding").collect()]
    assert result(vc.cluster_vectors(df, "vec_id", "embedding", 64)) == plain_clusters(rows, 64)


def test_intervals_hold_all_distances():
    rng = np.random.default_rng(1)
    numbers = rng.integers(-3000, 3000, (500, 7))
    inner = np.quantile(numbers, np.arange(1, 16) / 16, axis=0).astype(np.int64).T
    low, high = np.column_stack([numbers.min(axis=0), inner]), np.column_stack([inner - 1, numbers.max(axis=0)])
    centroids = rng.integers(-3000, 3000, (8, 7))
    codes, tables = vc.codes_of(numbers, low), vc.distance_tables(centroids, low, high)
    reach = sum(table[byte] for table, byte in zip(tables, codes.T))
    exact = vc.distances(numbers, centroids)
    assert (reach[:, :8] <= exact).all() and (exact <= reach[:, 8:]).all()
    assert (reach[:, 8:] - reach[:, :8]).mean() < 0.6 * exact.mean()
