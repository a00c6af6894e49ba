"""Centroid clustering of vectors in whole numbers, with exact results.

Vectors are turned into whole numbers, so that sums, means and distances are exact
and don't depend on the order of rows or the number of tasks. Each vector keeps its
inner products with all centroids in a table. When centroids move, only their
changed components are multiplied, and the products are brought up to date; the
nearest centroid follows from them. A centroid that has come to rest costs nothing.

Every round writes its table to the session's checkpoint folder. The driver only
sees centroids and sums by cluster, whose size doesn't depend on the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import job_folder

# Components up to this size keep all sums of 64-bit numbers exact.
LARGEST = 1 << 27


def whole_vectors(vectors: DataFrame, vector: str, dimensions: int, scale: int) -> DataFrame:
    """``point`` = floor(scale * component), for vectors of exactly ``dimensions``
    finite components. Others are left out, also those with a component that is
    larger than ``LARGEST`` once scaled."""
    scaled = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    fits = (F.size(vector) == dimensions) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST))
    return vectors.where(F.col(vector).isNotNull()).where(fits).withColumn(
        "point", F.when(fits, scaled.cast("array<int>")))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column with ``width`` numbers in each row, as a matrix."""
    return column.flatten().to_numpy().reshape(len(column), width).astype(np.int64)


def moved(before: np.ndarray, after: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Of each centroid that moved: its number, the changed components, and by how much."""
    change = after - before
    return [(c, np.flatnonzero(change[c]), change[c][change[c] != 0]) for c in np.flatnonzero(change.any(1))]


def assigned(rows: DataFrame, before: np.ndarray, after: np.ndarray) -> DataFrame:
    """Bring ``products`` from the old centroids to the new ones, and set ``cluster``
    to the nearest centroid (the first of equally near ones) and ``distance`` to its
    squared distance."""
    changes, norms = moved(before, after), (after ** 2).sum(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points, products = matrix(batch.column("point"), after.shape[1]), matrix(batch.column("products"), len(after))
            for centroid, places, change in changes:
                products[:, centroid] += points[:, places] @ change
            distances = norms - 2 * products + (points ** 2).sum(1)[:, None]
            nearest = distances.argmin(1)
            new = {"products": pa.ListArray.from_arrays(pa.array(np.arange(len(points) + 1) * len(after), pa.int32()),
                                                        pa.array(products.ravel())),
                   "cluster": pa.array(nearest, pa.int32()),
                   "distance": pa.array(distances[np.arange(len(points)), nearest])}
            yield pa.RecordBatch.from_arrays([new.get(n, batch.column(n)) for n in batch.schema.names], batch.schema.names)

    return rows.mapInArrow(run, rows.schema)


def cluster(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", clusters: int = 40,
            dimensions: int = 64, scale: int = 256, rounds: int = 5, seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Assign each vector to one of ``clusters`` centroids. Returns a row for each
    vector with ``key``, ``cluster`` and the squared ``distance``, and the centroids.

    The first centroids are the vectors whose ``<seed>:<key>`` has the smallest
    SHA-256 digests. Each round assigns all vectors, then moves every centroid to
    the floored mean of its vectors; one without vectors stays.

    Vectors that ``whole_vectors`` leaves out take no part. Repeated rows count as
    often as they occur, and vectors without a key count but are no first centroids.
    With fewer vectors than clusters each is a centroid; without any the result is empty.
    """
    spark, folder = vectors.sparkSession, job_folder(vectors.sparkSession, "clusters")
    points = whole_vectors(vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector")),
                           "vector", dimensions, scale).select("key", "point")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    first = points.where("key is not null").select("point", draw.alias("draw")).orderBy("draw", "point").limit(clusters)
    centroids = np.array([r.point for r in first.collect()], np.int64).reshape(-1, dimensions)
    start = np.zeros_like(centroids)
    rows = points.select("key", "point", F.array_repeat(F.lit(0).cast("long"), len(centroids)).alias("products"),
                         F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
    if not len(centroids):
        return rows.limit(0).select(F.col("key").alias(key), "cluster", "distance"), centroids
    for turn in range(rounds + 1):
        now = assigned(rows, start, centroids)
        now.write.parquet(f"{folder}/{turn}")
        rows = spark.read.schema(rows.schema).parquet(f"{folder}/{turn}")
        start = centroids
        if turn < rounds:
            centroids = means(rows, centroids)
    return rows.select(F.col("key").alias(key), "cluster", "distance"), centroids


def means(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floored mean of each cluster's points; clusters without points keep
    their centroid. Every task adds up its own points first."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            if batch.num_rows:
                owner = batch.column("cluster").to_numpy()
                np.add.at(total, owner, matrix(batch.column("point"), centroids.shape[1]))
                count += np.bincount(owner, minlength=len(count))
        place = np.tile(np.arange(centroids.shape[1] + 1), len(centroids))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(centroids)), centroids.shape[1] + 1)), pa.array(place),
             pa.array(np.column_stack([total, count]).ravel())], ["cluster", "place", "total"])

    parts = rows.select("cluster", "point").mapInArrow(sums, "cluster long, place long, total long")
    found = parts.groupBy("cluster", "place").agg(F.sum("total").alias("total")).toPandas()
    table = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    table[found.cluster, found.place] = found.total
    count = table[:, -1:]
    return np.where(count > 0, table[:, :-1] // np.maximum(count, 1), centroids)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster all embeddings: each vector's cluster and squared distance, the sums
    of distances over its cluster and over all vectors, and a digest of its centroid."""
    rows, centroids = cluster(spark.read.parquet(f"{folder}/embeddings.parquet"))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    sums = {r.cluster: r.total for r in rows.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    facts = spark.createDataFrame([(c, sums.get(c, 0), sum(sums.values()), d) for c, d in enumerate(digests)],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return rows.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
