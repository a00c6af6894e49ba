"""Toxicity as an ordered severity: cumulative-link regression on sparse words.

A stretch's severity grade is above k with probability sigmoid(x.w - t[k]), where
x counts hashed words and word beginnings. All thresholds share the weights w.
The expected severity is the sum of these probabilities over k.

A text is as severe as its worst stretch of ``STRETCH`` words, wherever that
begins. So all of a long text counts, but words that are harmless now and then
don't add up over its length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.bpe import swap_column
from eventide.llm.sampling import bounded_sample
from eventide.llm.text_batches import LETTERS, runs, slices, span_hashes, text_bytes
from eventide.session import job_folder

BUCKET_BITS = 20
BEGINNING = 5  # bytes of a word's beginning, which related words share
STRETCH = 200  # words that are graded together


def word_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """By word, the hash buckets of the word and of its beginning, and the first
    word of each text. Texts should be in lower case."""
    data, offsets = text_bytes(column)
    starts, ends, first = runs(LETTERS[data], offsets)
    whole = span_hashes(data, starts, ends)
    begun = span_hashes(data, starts, np.minimum(ends, starts + BEGINNING)) ^ np.uint64(0x5555)
    return (np.stack([whole, begun], 1) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), first


def worst_stretches(values: np.ndarray, ends: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """By text the greatest sum of ``values`` over a stretch, and the place where
    that begins. The stretch from place i ends before ``ends[i]``; the places of
    text t begin at ``first[t]``. A text without places has the sum 0 and place -1."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    sums, filled = total[ends] - total[:-1], np.flatnonzero(np.diff(first))
    most, begin = np.zeros(len(first) - 1), np.full(len(first) - 1, -1)
    if len(filled):
        most[filled] = np.maximum.reduceat(sums, first[filled])
        top = np.flatnonzero(sums == np.repeat(most, np.diff(first)))
        begin[filled] = top[np.searchsorted(top, first[filled])]
    return most, begin


@dataclass
class SeverityModel:
    weights: np.ndarray  # by bucket
    thresholds: np.ndarray

    def above(self, sums: np.ndarray) -> np.ndarray:
        """Chances that a text's grade is above 0, 1, ..., by text."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - sums[:, None], -60, 60)))


def fit(toxic: np.ndarray, rows: np.ndarray, words: np.ndarray, buckets: np.ndarray,
        grades: tuple[int, ...] = (1, 4, 7), steps: int = 400, rate: float = 0.05) -> SeverityModel:
    """Fit to flagged texts, given the marked ``buckets`` in them, each in text
    ``rows`` at the place ``words``, in this order.

    The flags say toxic or not; a toxic text's grade follows from how many words
    of a stretch are marked, at least ``grades[k]`` for grade k + 1.
    """
    if len(np.unique(toxic)) < 2:
        return SeverityModel(np.zeros(1 << BUCKET_BITS, np.float32), np.arange(len(grades)) + 6.0)
    first = np.searchsorted(rows, np.arange(len(toxic) + 1))
    place = rows * (words.max(initial=0) + STRETCH + 1) + words  # a stretch never reaches the next text
    ends = np.searchsorted(place, place + STRETCH)
    marked, _ = worst_stretches(np.diff(place, prepend=-1) != 0, ends, first)
    grade = np.where(toxic == 1, np.maximum(1, np.searchsorted(grades, marked, side="right")), 0)
    used, places = np.unique(buckets, return_inverse=True)
    weights, edge = np.full(len(used), 0.5), np.array([2.0, *np.zeros(len(grades) - 1)])
    moments = [np.zeros(len(used)), np.zeros(len(used)), np.zeros(len(edge)), np.zeros(len(edge))]
    for step in range(1, steps + 1):
        limits = np.cumsum([edge[0], *np.exp(edge[1:])])  # later thresholds are above earlier ones
        sums, begin = worst_stretches(weights[places], ends, first)
        above = SeverityModel(weights, limits).above(sums)
        # chance of each text's own grade, and its slopes at the limits on both sides
        full = np.concatenate([np.ones((len(sums), 1)), above, np.zeros((len(sums), 1))], 1)
        each = np.arange(len(sums))
        own = np.maximum(full[each, grade] - full[each, grade + 1], 1e-9)
        slope = full * (1 - full)
        by_limit = np.zeros_like(full)
        by_limit[each, grade] -= slope[each, grade] / own
        by_limit[each, grade + 1] += slope[each, grade + 1] / own
        by_sum = by_limit.sum(1)
        to_limits = -by_limit[:, 1:-1].mean(0)
        to_edges = np.cumsum(to_limits[::-1])[::-1] * np.array([1.0, *np.exp(edge[1:])])
        inside = (np.arange(len(rows)) >= begin[rows]) & (np.arange(len(rows)) < ends[begin[rows]])
        to_weights = np.bincount(places[inside], by_sum[rows[inside]], len(used)) / len(sums) + 1e-5 * weights
        for value, slope_, m, v in ((weights, to_weights, *moments[:2]), (edge, to_edges, *moments[2:])):
            m += 0.1 * (slope_ - m)
            v += 0.01 * (slope_**2 - v)
            value -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    table = np.zeros(1 << BUCKET_BITS, np.float32)
    table[used] = np.maximum(weights, 0)
    return SeverityModel(table, np.cumsum([edge[0], *np.exp(edge[1:])]))


def marking_buckets(texts: DataFrame, least: int = 3) -> DataFrame:
    """Each ``bucket`` that marks toxic texts: it is in ``least`` of them or more,
    and its odds there are beyond chance. ``texts`` have ``toxic`` and ``features``.
    A text counts by the share of its stretches that hold the bucket, so that a
    word isn't taken for a common one because long texts hold it somewhere."""
    def shares(batches):
        for batch in batches:
            for toxic, features in zip(batch.column("toxic").to_pylist(), batch.column("features")):
                found = features.values.to_numpy().astype(np.int64)
                stretch = np.arange(len(found)) // (2 * STRETCH)
                held, times = np.unique(np.unique(stretch << BUCKET_BITS | found) & (1 << BUCKET_BITS) - 1, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(held), toxic, np.int32)), pa.array(held.astype(np.int32)),
                     pa.array(times / (stretch.max(initial=0) + 1))], ["toxic", "bucket", "share"])

    sizes = {row["toxic"]: row["count"] for row in texts.groupBy("toxic").count().collect()}
    counts = texts.mapInArrow(shares, "toxic int, bucket int, share double").groupBy("bucket").agg(
        F.sum("toxic").alias("texts"), F.sum(F.col("toxic") * F.col("share")).alias("toxic"),
        F.sum((1 - F.col("toxic")) * F.col("share")).alias("clean"))
    toxic, clean = F.col("toxic") + 0.5, F.col("clean") + 0.5
    odds = F.log(toxic / (sizes.get(1, 0) + 1)) - F.log(clean / (sizes.get(0, 0) + 1))
    return counts.where((F.col("texts") >= least) & (odds > 2) & (odds > 3 * F.sqrt(1 / toxic + 1 / clean))).select("bucket")


def train(documents: DataFrame, labels: DataFrame, sample: int = 20_000) -> SeverityModel:
    """Fit to at most ``sample`` documents that have a ``toxic`` flag in
    ``labels`` (both by ``doc_id``; null flags don't count). Only marked words
    go to the driver, as hashes."""
    spark = documents.sparkSession
    flags = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    flagged = documents.select("doc_id", F.lower("text").alias("text"))

    def hashed(batches):
        for batch in slices(batches, "text"):
            features, first = word_features(batch.column("text"))
            column = pa.ListArray.from_arrays(pa.array(2 * first, pa.int32()), pa.array(features.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), column], ["toxic", "features"])

    flagged = flagged.join(bounded_sample(flags, "doc_id", sample), "doc_id").select("toxic", "text")
    folder = job_folder(spark, "toxicity")
    flagged.mapInArrow(hashed, "toxic int, features array<int>").write.parquet(folder)
    texts = spark.read.schema("toxic int, features array<int>").parquet(folder)
    marks = np.array([row.bucket for row in marking_buckets(texts).collect()], np.int64)

    def marked(batches):
        is_mark = np.zeros(1 << BUCKET_BITS, bool)
        is_mark[marks] = True
        for batch in batches:
            column = batch.column("features")
            features, sizes = column.flatten().to_numpy(), column.value_lengths().to_numpy()
            hits = np.flatnonzero(is_mark[features])
            ends = np.cumsum(sizes)
            text = np.searchsorted(ends, hits, side="right")
            offsets = pa.array(np.searchsorted(hits, np.concatenate([[0], ends])), pa.int32())
            words = pa.array(((hits - (ends - sizes)[text]) // 2).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.ListArray.from_arrays(offsets, words),
                                              pa.ListArray.from_arrays(offsets, pa.array(features[hits]))], ["toxic", "words", "buckets"])

    rows = texts.mapInArrow(marked, "toxic int, words array<int>, buckets array<int>").toPandas()
    joined = lambda lists: np.concatenate([np.zeros(0, np.int64), *lists]).astype(np.int64)
    return fit(rows.toxic.to_numpy(), np.repeat(np.arange(len(rows)), rows.buckets.map(len)), joined(rows.words), joined(rows.buckets))


def grade(texts: DataFrame, model: SeverityModel, text: str = "text") -> DataFrame:
    """Add ``severity`` (expected grade), ``grade`` (the likeliest, from 0) and
    ``kept`` (false if a grade above 0 is likelier than not). Null and empty
    texts are graded as texts without a toxic word. Columns of these names are
    replaced, and repeated rows stay."""
    new = ("severity", "grade", "kept")
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in texts.schema if f.name not in (text, *new))
    known = texts.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = known.value
        for batch in slices(batches, text, 4 << 20):
            features, first = word_features(batch.column(text))
            ends = np.minimum(np.arange(len(features)) + STRETCH, np.repeat(first[1:], np.diff(first)))
            above = model.above(worst_stretches(model.weights[features].sum(1), ends, first)[0])
            chances = -np.diff(above, axis=1, prepend=1, append=0)
            batch = swap_column(batch, text, "severity", pa.array(above.sum(1)))
            batch = swap_column(batch, text, "grade", pa.array(chances.argmax(1).astype(np.int32)))
            yield swap_column(batch, text, "kept", pa.array(above[:, 0] < 0.5))

    lower = texts.withColumn(text, F.lower(text))
    return lower.mapInArrow(run, f"{fields}severity double, grade int, kept boolean")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Grade every document with a model fitted to the flags in ``labels``."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return grade(documents, train(documents, spark.read.parquet(f"{folder}/labels.parquet")))
