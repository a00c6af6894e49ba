"""Clustering in whole numbers against a plain version in Python integers."""

import hashlib
import math

import numpy as np

from eventide.llm import clusters


def plain(vectors, k, dimensions, rounds=5):
    """Assign all vectors to all centroids anew in every round."""
    points = [(i, [math.floor(256 * float(x)) for x in v]) for i, v in vectors]
    keyed = [p for p in points if p[0] is not None]
    first = sorted(keyed, key=lambda p: (hashlib.sha256(f"2:{p[0]}".encode()).hexdigest(), p[1]))[:k]
    centroids = [p for _, p in first]

    def nearest():
        out = []
        for i, p in points:
            distances = [sum((a - b) ** 2 for a, b in zip(p, c)) for c in centroids]
            out.append((i, distances.index(min(distances)), min(distances)))
        return out

    for _ in range(rounds):
        owners = nearest()
        for c in range(len(centroids)):
            own = [p for (_, p), (_, o, _) in zip(points, owners) if o == c]
            if own:
                centroids[c] = [sum(column) // len(own) for column in zip(*own)]
    return nearest(), centroids


def test_equals_plain_clustering(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, rng.normal(i % 5, 1.0, 6).round(2).tolist()) for i in range(300)]
    vectors += [vectors[7], vectors[7], (None, vectors[9][1]), (900, [0.0] * 6), (901, [0.0] * 6)]
    left_out = [(1000, None), (1001, [1.0] * 5), (1002, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (1003, [float("nan")] * 6),
                (1004, [float("inf")] + [0.0] * 5), (1005, [1e30] * 6), (1006, [])]
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in vectors + left_out],
                                  "vec_id long, embedding array<double>, cluster int, distance int").repartition(4)
    rows, centroids = clusters.cluster(table, clusters=12, dimensions=6)
    expected, expected_centroids = plain(vectors, 12, 6)
    order = lambda row: tuple(-1 if x is None else x for x in row)
    assert sorted(map(tuple, rows.collect()), key=order) == sorted(expected, key=order)
    assert centroids.tolist() == expected_centroids


def test_fewer_vectors_than_clusters_and_none(spark):
    two = spark.createDataFrame([(1, [1.0, 2.0]), (2, [5.0, 5.0])], "vec_id long, embedding array<float>")
    rows, centroids = clusters.cluster(two, clusters=9, dimensions=2)
    assert len(centroids) == 2 and {r.distance for r in rows.collect()} == {0}
    rows, centroids = clusters.cluster(two.limit(0), dimensions=2)
    assert rows.collect() == [] and rows.columns == ["vec_id", "cluster", "distance"] and not len(centroids)


def test_only_changed_components_are_multiplied():
    before = np.array([[1, 2, 3], [4, 5, 6], [7, 8, 9]])
    after = np.array([[1, 2, 3], [4, 0, 6], [8, 8, 7]])
    found = [(c, places.tolist(), change.tolist()) for c, places, change in clusters.moved(before, after)]
    assert found == [(1, [1], [-5]), (2, [0, 2], [1, -2])]
