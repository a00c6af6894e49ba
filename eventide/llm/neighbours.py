"""Nearest neighbours by inner product, from balanced posting lists.

Centroids are fitted to a bounded sample, and every vector goes to the list of
its nearest centroid, and to further ones if it lies near the boundary. A query
finds its nearest centroids in a graph that each task holds in memory, and drops
lists that are much farther than the nearest. Lists are cut into parts of bounded
size, so a list that holds a third of all vectors is many small tasks.

How many lists a query has to search grows with the table. So the true neighbours
of some queries are found by comparing these with all vectors, and the search is
made wide enough to reach nearly all of them.

The largest inner product is the smallest distance once every vector has one
more component that makes all of them equally long.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.sampling import bounded_sample
from eventide.session import job_folder


@dataclass
class CentroidGraph:
    centroids: np.ndarray
    links: np.ndarray  # by centroid, its nearest ones

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, degree: int = 32, rounds: int = 12) -> CentroidGraph:
        """K-means that holds lists at equal sizes: the fuller a list was in the
        last round, the farther away its centroid counts."""
        rng = np.random.default_rng(7)
        lists = min(lists, len(sample))
        centroids, fill = sample[rng.choice(len(sample), lists, replace=False)], np.ones(lists)
        for _ in range(rounds):
            spread = squared(sample[:200], centroids).min(1).mean()
            owner = np.concatenate([(squared(part, centroids) + 0.1 * spread * fill).argmin(1)
                                    for part in np.array_split(sample, -(-len(sample) // 1000))])
            size = np.bincount(owner, minlength=lists)
            fill = 0.5 * fill + 0.5 * size * lists / len(sample)
            sums = np.zeros_like(centroids)
            np.add.at(sums, owner, sample)
            # an empty list starts anew at some vector
            centroids = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], sample[rng.choice(len(sample), lists)])
        near = np.concatenate([np.argsort(squared(part, centroids), axis=1, kind="stable")[:, :degree + 1]
                               for part in np.array_split(centroids, -(-lists // 1000))])
        return cls(centroids, near)

    def nearest(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest centroids of each point, nearest first, and their
        distances. Up to some ten thousand centroids, all distances at once cost less
        than following links."""
        beam = max(width, 32)
        if 16 * beam * self.links.shape[1] <= len(self.centroids):
            return self.walk(points, width, beam)
        far = squared(points, self.centroids)
        order = np.argsort(far, axis=1, kind="stable")[:, :width]
        return order, np.sqrt(np.take_along_axis(far, order, 1))

    def walk(self, points: np.ndarray, width: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Nearly the same by a walk that starts at spread-out centroids and follows
        links from the ``beam`` best ones so far, until these don't change."""
        count = len(self.centroids)
        entries = np.unique(np.linspace(0, count - 1, max(beam, 4 * int(count**0.5))).astype(int))
        best = entries[np.argsort(squared(points, self.centroids[entries]), axis=1, kind="stable")[:, :beam]]
        while True:
            found = np.sort(np.concatenate([best, self.links[best].reshape(len(points), -1)], 1), axis=1)
            far = ((self.centroids[found] - points[:, None]) ** 2).sum(2)
            far[:, 1:][found[:, 1:] == found[:, :-1]] = np.inf
            order = np.argsort(far, axis=1, kind="stable")[:, :beam]
            new = np.take_along_axis(found, order, 1)
            if (new == best).all():
                return new[:, :width], np.sqrt(np.take_along_axis(far, order[:, :width], 1))
            best = new


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of two arrays."""
    return np.maximum((a**2).sum(1)[:, None] - 2 * a @ b.T + (b**2).sum(1), 0)


def _listed(rows: DataFrame, graph, longest: float, width: int, ratio: float, name: str,
            sizes: np.ndarray | None = None, least: int = 0) -> DataFrame:
    """Each row once for every list it belongs to. ``longest`` is the length
    that vectors are brought to; queries stay as they are (0). Farther lists are
    taken in too while the nearer ones hold fewer than ``least`` vectors."""
    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at:at + 256]
                points = np.stack(part.vector)
                rest = np.sqrt(np.maximum(longest**2 - (points**2).sum(1), 0)) if longest else np.zeros(len(points))
                lists, far = graph.value.nearest(np.column_stack([points, rest]), width)
                near = far <= ratio * far[:, :1] + 1e-12
                if least:
                    near |= np.cumsum(sizes[lists], axis=1) - sizes[lists] < least
                row, place = np.nonzero(near)
                yield pd.DataFrame({name: part[name].to_numpy()[row], "vector": part.vector.to_numpy()[row],
                                    "list": lists[row, place], "place": place})

    return rows.mapInPandas(run, f"{name} long, vector array<double>, list int, place int")


def _reach(graph: CentroidGraph, points: np.ndarray, query: np.ndarray, vector: np.ndarray, lists: np.ndarray,
           share: float = 0.97) -> tuple[int, float]:
    """How many lists, and how much farther ones than the nearest, reach ``share``
    of the true neighbours: ``vector`` is one of ``points[query]`` and in ``lists``."""
    far = np.sqrt(squared(points, graph.centroids))
    order = far.argsort(axis=1, kind="stable").argsort(axis=1)
    needed = pd.DataFrame({"query": query, "vector": vector, "place": order[query, lists] + 1,
                           "ratio": far[query, lists] / np.maximum(far.min(1)[query], 1e-12)})
    needed = needed.groupby(["query", "vector"]).min()
    return int(needed.place.quantile(share, "higher")), float(needed.ratio.quantile(share, "higher"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, list_size: int = 500, most_lists: int = 20_000,
                       sample: int = 20_000, replicas: int = 4, boundary: float = 1.05, width: int = 64,
                       ratio: float = 1.6, part_size: int = 2000, probes: int = 100,
                       first_lists: int = 8) -> DataFrame:
    """The ``k`` vectors of the largest inner product with each query.

    Both tables have ``vec_id`` long and ``embedding`` (array of numbers).
    Vectors that are null, zero, or hold null or non-finite components take no
    part, and neither do those of another length than most. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller id, and a query is no neighbour of its own id.

    A vector is in up to ``replicas`` lists, those at most ``boundary`` times as
    far as its nearest; a query searches up to ``width`` lists, at most
    ``ratio`` times as far. Both are widened until they reach 97 % of the true
    neighbours of about ``probes`` queries. Each query searches its ``first_lists``
    nearest lists first. Repeated rows count once, and other columns don't matter.
    """
    spark = vectors.sparkSession
    folder = job_folder(spark, "neighbours")

    def valid(rows: DataFrame, name: str) -> DataFrame:
        sound = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))  # NaN is above infinity
        vector = F.col("embedding").cast("array<double>")
        return rows.select(F.col("vec_id").alias(name), vector.alias("vector")).where(
            F.col(name).isNotNull() & F.forall("vector", sound) & F.exists("vector", lambda x: x != 0))

    base, asked = valid(vectors, "vec_id"), valid(queries, "query_id")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    facts = base.agg(F.count("*").alias("n"), F.max(length).alias("longest"), F.mode(F.size("vector")).alias("size")).first()
    if not facts["n"]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    base, asked = (rows.where(F.size("vector") == facts["size"]) for rows in (base, asked))
    drawn = np.array([r.vector for r in bounded_sample(base, "vec_id", sample).select("vector").collect()])
    drawn = np.column_stack([drawn, np.sqrt(np.maximum(facts["longest"] ** 2 - (drawn**2).sum(1), 0))])
    drawn = drawn[np.lexsort(drawn.T)]
    graph = spark.sparkContext.broadcast(CentroidGraph.fit(drawn, min(most_lists, -(-facts["n"] // list_size))))

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    members = stored(_listed(base, graph, facts["longest"], replicas, boundary, "vec_id"), "members")
    sizes = np.zeros(len(graph.value.centroids), np.int64)
    for row in members.groupBy("list").count().collect():  # at most ``most_lists`` rows
        sizes[row["list"]] = row["count"]
    def best(q: pd.DataFrame, v: pd.DataFrame) -> pd.DataFrame:
        if not len(q) or not len(v):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        q, v = q.drop_duplicates("query_id"), v.drop_duplicates("vec_id")
        a, b = np.stack(q.vector), np.stack(v.vector)
        ids, asks = v.vec_id.to_numpy(), q.query_id.to_numpy()
        rough = np.where(asks[:, None] == ids, -np.inf, a @ b.T)
        last = np.partition(rough, -min(k, len(v)), axis=1)[:, -min(k, len(v))]
        # all that may be among the best, scored again so that equal vectors tie exactly
        row, col = np.nonzero((rough >= last[:, None] - 1e-9 * (1 + np.abs(last[:, None]))) & (rough > -np.inf))
        if "least" in q:  # vectors that are no better than those found before are left out
            least = q.least.to_numpy()[row]
            row, col = (x[rough[row, col] >= least - 1e-9 * (1 + np.abs(least))] for x in (row, col))
        out = pd.DataFrame({"query_id": asks[row], "vec_id": ids[col], "score": (a[row] * b[col]).sum(1)})
        return out.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    ranked = lambda found: found.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    probe = bounded_sample(asked, "query_id", probes).toPandas().drop_duplicates("query_id", ignore_index=True)
    if len(probe):
        true = ranked(base.mapInPandas(lambda batches: (best(probe, part) for part in batches), "query_id long, vec_id long, score double"))
        true = true.join(members.select("vec_id", "list"), "vec_id").select("query_id", "vec_id", "list").toPandas()
        if len(true):
            points = np.column_stack([np.stack(probe.vector), np.zeros(len(probe))])
            lists, farther = _reach(graph.value, points, pd.Index(probe.query_id).get_indexer(true.query_id),
                                    true.vec_id.to_numpy(), true["list"].to_numpy())
            width, ratio = max(width, lists), max(ratio, farther)
    searches = stored(_listed(asked, graph, 0.0, width, ratio, "query_id", sizes, 20 * k), "searches")
    # at most ``most_lists`` rows: into how many parts each list and its queries are cut
    parts = lambda rows, name: rows.groupBy("list").agg(F.ceil(F.count("*") / part_size).cast("int").alias(name))
    cuts = F.broadcast(parts(members, "parts").join(parts(searches, "batches"), "list"))
    own = lambda name, count: F.pmod(F.hash(name), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    keys = ["list", "part", "batch"]
    right = members.join(cuts, "list").withColumn("part", own("vec_id", "parts")).withColumn("batch", every("batches"))
    right = right.select(*keys, "vec_id", "vector")

    def search(some: DataFrame, *more: str) -> DataFrame:
        left = some.join(cuts, "list").withColumn("batch", own("query_id", "batches")).withColumn("part", every("parts"))
        return left.select(*keys, "query_id", "vector", *more).groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
            best, "query_id long, vec_id long, score double")

    # the nearest lists hold most neighbours; farther ones then only return better vectors
    near = stored(ranked(search(searches.where(F.col("place") < first_lists))), "near")
    known = near.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("least"))
    others = searches.where(F.col("place") >= first_lists).join(known, "query_id", "left")
    others = others.withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
    return ranked(near.drop("rank").unionByName(search(others, "least")))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth id."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 20 = 0"))
