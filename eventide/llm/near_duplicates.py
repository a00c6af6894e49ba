"""Near-duplicate texts by the Jaccard similarity of their word shingles.

Every distinct set of shingles gets a SetSketch: registers that hold the least
hash of the set on an exponential scale, cut off at both ends. Bands of equal
registers propose pairs, a likelihood estimate from both sketches drops hopeless
ones, and the full sets decide. Linked texts form groups, found by repeated
joins to the smallest neighbour.

A bucket of texts that share a band is never expanded into pairs. Its members
are compared with one of them, the centre; if they still fall into several
groups, another round picks another centre, until a round finds no new link.
The members of buckets that are open even then, such as texts from one template,
are joined on their rarest shingles, which finds every pair that is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.sampling import bounded_sample
from eventide.llm.text_batches import LOWER, SPACES, mixed, runs, slices, span_hashes, text_bytes
from eventide.session import job_folder

BANDS, ROWS = 35, 6  # at similarity 0.8, all bands of a pair differ once in 40,000 pairs
BASE, SCALE = 1.001, 20.0  # sketch parameters: relative step and rate of the registers
_FACTORS = np.random.default_rng(9).integers(1, 2**62, (2, BANDS * ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct runs of ``words`` words
    in lower-cased A-Z; a shorter text is one run, and one without words none."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, ends, first = runs(~SPACES[data], offsets)
    word = span_hashes(data, starts, ends)
    multipliers = mixed(np.arange(1, words + 1, dtype=np.uint64))
    run = np.zeros(len(word), np.uint64)
    for k, m in enumerate(multipliers):
        run[:len(word) - k] += word[k:] * m
    run = mixed(run)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= words:
            yield np.unique(run[a:b - words + 1])
        else:
            yield mixed((word[a:b] * multipliers[:b - a]).sum(keepdims=True, dtype=np.uint64)) if b > a else word[:0]


def sketch(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers. The sketch of a union is the maximum of sketches."""
    least = np.full(BANDS * ROWS, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 1024):
        least = np.minimum(least, (shingles[at:at + 1024, None] * _FACTORS[0] + _FACTORS[1]).min(0))
    # a uniform minimum u is an exponential one by -log(1 - u)
    waiting = -np.log1p(-(least / 2.0**64).clip(2.0**-64, 1 - 2.0**-53)) / SCALE
    return np.floor(1 - np.log(waiting) / np.log(BASE)).clip(0, 2**16 - 1).astype("<u2")


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The likeliest Jaccard similarity of pairs of sets, given the registers of
    both (by pair) and their sizes, from how often one register is above, below
    or equal to the other."""
    above, below = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    equal = a.shape[1] - above - below
    share = (size_a / (size_a + size_b))[:, None]
    grid = np.linspace(0, 1, 101)[None, :]
    chance = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)
    more, less = chance(share - (1 - share) * grid), chance(1 - share - share * grid)
    likely = above * np.log(more) + below * np.log(less) + equal * np.log(np.clip(1 - more - less, 1e-9, 1))
    likely = np.where(grid <= np.minimum(share, 1 - share) / np.maximum(share, 1 - share) + 1e-9, likely, -np.inf)
    return grid[0][likely.argmax(1)]


def _sketches(documents: DataFrame, words: int) -> DataFrame:
    """By document the size of its set, 128 bits that identify it, and its
    sketch (null for an empty set)."""
    def run(batches):
        for batch in slices(batches, "text", 2 << 20):
            sets = list(shingle_sets(batch.column("text"), words))
            names = np.frombuffer(b"".join(hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets), "<i8")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(names[::2]), pa.array(names[1::2]),
                 pa.array([sketch(s).tobytes() if len(s) else None for s in sets], pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "registers"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, registers binary")


def _sets(documents: DataFrame, words: int) -> DataFrame:
    def run(batches):
        for batch in slices(batches, "text", 2 << 20):
            sets = [s.tobytes() for s in shingle_sets(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, shingles binary")


def _hopeful(pairs: DataFrame, least: float) -> DataFrame:
    """Pairs (with sizes and registers of both) that may reach ``least``: whose
    estimate is less than five standard errors below it."""
    margin = 5 * (least * (1 - least) / (BANDS * ROWS)) ** 0.5

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for p in batches:
            if len(p):
                a, b = (np.frombuffer(b"".join(p[c]), "<u2").reshape(len(p), -1) for c in ("registers_a", "registers_b"))
                near = estimated_similarity(a, b, p.size_a.to_numpy(float), p.size_b.to_numpy(float)) >= least - margin
                yield p.loc[near, ["a", "b"]]

    return pairs.mapInPandas(run, "a long, b long")


def _confirmed(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full sets reach the similarity, compared in whole numbers."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for p in batches:
            linked = np.zeros(len(p), bool)
            for i, (a, b) in enumerate(zip(p.shingles_a, p.shingles_b)):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                common = len(np.intersect1d(a, b, assume_unique=True))
                linked[i] = 100 * common >= percent * (len(a) + len(b) - common)
            yield p.loc[linked, ["a", "b"]]

    return pairs.mapInPandas(run, "a long, b long")


def _rarest(sets: DataFrame, percent: int, sample: int = 20_000) -> DataFrame:
    """The rarest shingles of each set, by ``rank`` from 0: as many as it takes
    for sets that reach the similarity to share one. ``sets`` have ``node``,
    ``group`` and ``shingles``.

    Any order that is the same for all sets finds all pairs; how often shingles
    occur in a sample, counted by hash, only makes the shared ones few.
    """
    bits = 20
    place = lambda shingles: (shingles >> np.uint64(64 - bits)).astype(np.int64)

    def tally(batches):
        count = np.zeros(1 << bits, np.int64)
        for batch in slices(batches, "shingles"):
            count += np.bincount(place(np.frombuffer(b"".join(batch.column("shingles").to_pylist()), np.uint64)), minlength=1 << bits)
        often = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(often), pa.array(count[often])], ["place", "n"])

    counted = bounded_sample(sets, "node", sample).select("shingles").mapInArrow(tally, "place long, n long")
    # up to a million rows, small as columns, but not as Python objects
    counted = counted.groupBy("place").agg(F.sum("n").alias("n")).where("n > 1").toArrow()
    often = np.zeros(1 << bits, np.int32)
    often[counted["place"].to_numpy()] = counted["n"].to_numpy()
    known = sets.sparkSession.sparkContext.broadcast(often)

    def run(batches):
        for batch in slices(batches, "shingles", 2 << 20):
            found = [np.frombuffer(x, np.uint64) for x in batch.column("shingles").to_pylist()]
            sizes = np.array([len(x) for x in found])
            taken = sizes - -(-percent * sizes // 100) + 1
            first = [x[np.argsort(known.value[place(x)], kind="stable")[:n]] for x, n in zip(found, taken)]
            of = np.repeat(np.arange(len(found)), taken)
            rank = np.arange(len(of)) - np.repeat(np.cumsum(taken) - taken, taken)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(first).view(np.int64)), batch.column("node").take(pa.array(of)),
                 batch.column("group").take(pa.array(of)), pa.array(sizes[of]), pa.array(rank)],
                ["shingle", "node", "group", "size", "rank"])

    return sets.mapInArrow(run, "shingle long, node long, group long, size long, rank long")


def _sharing_rare(rarest: DataFrame, percent: int, part_size: int = 2000) -> DataFrame:
    """Pairs of different groups that share one of their rarest shingles, where
    what follows it in both sets is enough to reach the similarity.

    Texts meet the other groups of a shingle before their members, and only groups
    that hold sizes and ranks with which a pair can reach the similarity, so the
    texts of one large group or one template don't all meet each other. A shingle
    of many texts is cut into parts.
    """
    facts = rarest.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high"),
                                          F.ceil(F.count("*") / part_size).cast("int").alias("parts"))
    rows = rarest.join(facts.where("low != high").select("shingle", "parts"), "shingle")
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    # the smaller set of a pair shares a shingle that is among its very first
    small = rows.where((100 + percent) * (F.col("size") - F.col("rank")) >= 2 * percent * F.col("size")).select(
        "shingle", F.pmod(F.hash("node"), "parts").alias("part"), F.col("node").alias("a"), F.col("group").alias("group_a"),
        F.col("size").alias("size_a"), F.col("rank").alias("rank_a"))
    others = rows.groupBy("shingle", "group", "parts").agg(
        F.min("size").alias("low"), F.max("size").alias("high"), F.max(F.col("size") - F.col("rank")).alias("most_left"))
    left = F.least(F.col("size_a") - F.col("rank_a"), F.col("most_left"))
    met = small.join(others.select("shingle", "group", "low", "high", "most_left", every), ["shingle", "part"]).where(
        (F.col("group") != F.col("group_a")) & (F.col("high") >= F.col("size_a")) & (100 * F.col("size_a") >= percent * F.col("low"))
        & ((100 + percent) * left >= percent * (F.col("size_a") + F.greatest("size_a", "low"))))
    met = met.drop("low", "high", "most_left")
    pairs = met.join(rows.select("shingle", "group", "node", "size", "rank", every), ["shingle", "group", "part"])
    rest = F.least(F.col("size_a") - F.col("rank_a"), F.col("size") - F.col("rank"))
    return pairs.where((F.col("size_a") <= F.col("size")) & ((100 + percent) * rest >= percent * (F.col("size_a") + F.col("size")))).select(
        F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")).distinct()


def connected(links: DataFrame, folder: str) -> DataFrame:
    """The smallest ``group`` that each linked ``node`` reaches over links (a, b).

    Each step joins every node's larger neighbours to its smallest one, then
    the smaller ones, which keeps hot nodes from growing; it ends when all
    links lead to a smallest node. Steps are written to ``folder``.
    """
    spark, step, before = links.sparkSession, 0, None
    links = links.toDF("a", "b")
    while True:
        both = links.union(links.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))
        )).alias("x")).select("x.*")
        small.where("a != b").distinct().write.parquet(f"{folder}/step_{step}")
        links = spark.read.schema("a long, b long").parquet(f"{folder}/step_{step}")
        now = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == before:
            return links.toDF("node", "group")
        before, step = now, step + 1


def merged_groups(groups: DataFrame | None, links: DataFrame, folder: str) -> DataFrame:
    """``groups`` after more links. Only the groups that these tie together are
    searched, not their members."""
    if groups is None:
        return connected(links, folder)
    ends = links.join(groups.toDF("a", "group_a"), "a", "left").join(groups.toDF("b", "group_b"), "b", "left")
    ends = ends.select(F.coalesce("group_a", "a").alias("a"), F.coalesce("group_b", "b").alias("b")).where("a != b")
    joined = connected(ends, folder)
    moved = groups.join(joined.toDF("group", "into"), "group", "left").select("node", F.coalesce("into", "group").alias("group"))
    return moved.unionByName(joined)


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80, rounds: int = 8) -> DataFrame:
    """Group documents (``doc_id`` long, ``text``) that reach a Jaccard similarity
    of ``percent`` %, directly or through others.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id of the
    group) and ``kept`` (whether it is the document's own) for each row. Texts
    without words are linked with nothing, and neither are rows without an id,
    which are kept with a null component. Rows that share an id count as one
    document. Intermediate tables go to the session's checkpoint folder.
    """
    spark = documents.sparkSession
    folder = job_folder(spark, "near_duplicates")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    sketched = stored(_sketches(documents, words), "sketches")
    # equal sets are one node from here on, named by their smallest document
    linkable = sketched.where("n_shingles > 0 and doc_id is not null")
    same = linkable.groupBy("n_shingles", "set_a", "set_b").agg(F.min("doc_id").alias("node"))
    same = stored(same, "same")
    nodes = linkable.join(same.select("set_a", "set_b", F.col("node").alias("doc_id")), ["set_a", "set_b", "doc_id"])
    nodes = nodes.select("doc_id", "n_shingles", "registers").distinct()
    width = 2 * ROWS
    bands = nodes.select(F.col("doc_id").alias("node"), F.explode(F.array(*[
        F.xxhash64(F.lit(band), F.substring("registers", 1 + band * width, width)) for band in range(BANDS)])).alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    bands = stored(bands.join(shared, "band"), "bands")
    a = nodes.toDF("a", "size_a", "registers_a")
    b = nodes.toDF("b", "size_b", "registers_b")

    def linked(pairs: DataFrame, turn: int | str) -> DataFrame:
        sized = pairs.join(a, "a").join(b, "b").where(
            100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b"))
        hopeful = stored(_hopeful(sized, percent / 100), f"hopeful_{turn}")
        wanted = hopeful.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        sets = stored(_sets(documents.join(wanted, "doc_id", "left_semi"), words).distinct(), f"sets_{turn}")
        full = hopeful.join(sets.toDF("a", "shingles_a"), "a").join(sets.toDF("b", "shingles_b"), "b")
        return stored(_confirmed(full, percent), f"links_{turn}")

    groups = tried = None
    for turn in range(rounds):
        # the first centre is the smallest node, later ones are drawn by a hash
        if groups is None:
            centres = bands.groupBy("band").agg(F.min("node").alias("a"))
            pairs = bands.join(centres, "band").where("node != a").select("a", F.col("node").alias("b"))
        else:
            # a bucket that is one group by now has nothing left to find, and is left out from here on
            now = bands.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
            centres = now.groupBy("band").agg(
                F.min_by(F.struct("node", "group"), F.xxhash64("node", "band", F.lit(turn))).alias("centre"),
                F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
            now = stored(now.join(centres.select("band", "centre"), "band"), f"bands_{turn}")
            bands = now.select("band", "node")
            pairs = now.where(F.col("group") != F.col("centre.group")).select(
                F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b"))
        pairs = pairs.distinct()
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = stored(pairs, f"pairs_{turn}")
        tried = pairs if tried is None else tried.union(pairs)
        new = linked(pairs, turn)
        if new.isEmpty():
            break
        groups = stored(merged_groups(groups, new, f"{folder}/groups_{turn}"), f"grouped_{turn}")

    last = bands.withColumn("group", F.col("node")) if groups is None else bands.join(groups, "node", "left").withColumn(
        "group", F.coalesce("group", "node"))
    # the only pair of a bucket of two has been compared
    still = last.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("n"))
    waiting = stored(last.join(still.where("low != high and n > 2").select("band"), "band").select("node", "group").distinct(), "waiting")
    if not waiting.isEmpty():
        sets = _sets(documents.join(waiting.select(F.col("node").alias("doc_id")), "doc_id", "left_semi"), words)
        sets = sets.where(F.length("shingles") > 0).distinct().join(waiting, F.col("doc_id") == F.col("node"))
        rarest = stored(_rarest(stored(sets.select("node", "group", "shingles"), "waiting_sets"), percent), "rarest")
        new = linked(_sharing_rare(rarest, percent).join(tried, ["a", "b"], "left_anti"), "rare")
        if not new.isEmpty():
            groups = stored(merged_groups(groups, new, f"{folder}/groups_rare"), "grouped_rare")

    same = same.select("set_a", "set_b", "node")
    if groups is not None:
        same = same.join(groups, "node", "left").select("set_a", "set_b", F.coalesce("group", "node").alias("node"))
    placed = sketched.drop("registers").join(same, ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("node")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return placed.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all documents, by shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), words=4)
