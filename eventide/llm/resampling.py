"""Draw documents that resemble a target collection, by importance resampling.

Words and pairs of words are hashed into buckets. A bucket's gain tells how much
more common it is in the target than in the documents, and a document's weight is
the mean gain of its features. Random noise of a Gumbel distribution is added to
the weights, so that the highest scores are a sample without replacement in which
likely documents are likely to be drawn.

Checksums are computed for each distinct feature of a block of texts at once:
features of equal length form the rows of a matrix of bytes, and all checksums of
the matrix go forward one column at a time.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.text_batches import LOWER, runs, slices, text_bytes
from eventide.session import job_folder

# Bytes of words: digits, a-z, and all bytes of characters beyond ASCII.
IN_WORDS = np.array([chr(b).isdigit() or chr(b).islower() for b in range(128)] + [True] * 128)
# Longer words are rare, and their checksums are computed one by one.
LONGEST_COLUMN = 64


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


CRC_TABLE = _crc_table()


def advanced(crcs: np.ndarray, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Continue each CRC-32 with the ``sizes`` bytes of ``data`` from ``starts`` on."""
    out = crcs.astype(np.uint32)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        if size > LONGEST_COLUMN:
            for row in rows:
                out[row] = zlib.crc32(data[starts[row]:starts[row] + size], int(out[row]))
            continue
        state = ~out[rows]
        for column in range(size):
            state = CRC_TABLE[(state ^ data[starts[rows] + column]) & 0xFF] ^ (state >> 8)
        out[rows] = ~state
    return out


def features(column: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of each word of the texts; that of the word with its successor,
    or -1 at the end of a text; and the first word of each text."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    inside = IN_WORDS[data]
    starts, ends, first = runs(inside, offsets)
    edges = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    joined = data[inside]
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(joined)])
    words = words.dictionary_encode()
    codes, (joined, edges) = words.indices.to_numpy().astype(np.int64), binary_bytes(words.dictionary)
    sizes = np.diff(edges)
    single = advanced(np.zeros(len(sizes), np.uint32), joined, edges[:-1], sizes)
    # the checksum of a pair goes on from its first word and a space
    spaced = advanced(single, np.array([0x20], np.uint8), np.zeros(len(sizes), np.int64), np.ones(len(sizes), np.int64))
    follows = np.ones(len(codes), bool)
    follows[first[first > 0] - 1] = False
    follows[-1:] = False
    at = np.flatnonzero(follows)
    pairs, pair_of = np.unique(codes[at] * len(sizes) + codes[at + 1], return_inverse=True)
    left, right = np.divmod(pairs, max(len(sizes), 1))
    double = advanced(spaced[left], joined, edges[right], sizes[right])
    of_pairs = np.full(len(codes), -1, np.int64)
    of_pairs[at] = (double % buckets)[pair_of]
    return (single % buckets).astype(np.int64)[codes], of_pairs, first


def binary_bytes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of binary values in a row, and where each begins."""
    _, offsets, data = words.buffers()
    return np.frombuffer(data or b"", np.uint8), np.frombuffer(offsets, np.int64)[:len(words) + 1]


def bucket_counts(texts: DataFrame, text: str, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket. Each task adds up its
    own texts first."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches, text):
            words, pairs, _ = features(batch.column(text), buckets)
            total += np.bincount(words, minlength=buckets) + np.bincount(pairs[pairs >= 0], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    found = texts.select(text).mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(buckets, np.int64)
    out[found.bucket] = found.n
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in the
    target, rounded down. Every bucket counts once more than it occurs."""
    n, all_documents, all_target = len(documents), float(documents.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_documents + n) / ((s + 1) * (all_target + n))))
                     for s, t in zip(documents.astype(float).tolist(), target.astype(float).tolist())], np.int64)


def scored(documents: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text",
           buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """``key``, ``n_words``, ``n_features``, ``weight`` and ``score`` of each document.

    ``target`` holds texts in a column of the same name. Texts that are null or
    have no word weigh 0. Repeated rows count as often as they occur; equal keys get
    equal noise, and a null key counts as an empty one.
    """
    gains = bucket_gains(bucket_counts(documents, text, buckets), bucket_counts(target, text, buckets))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, pairs, first = features(batch.column("text"), buckets)
            sums = np.concatenate([[0], np.cumsum(gains[words] + np.where(pairs >= 0, gains[pairs], 0))])
            n_words = np.diff(first)
            n_features = np.maximum(2 * n_words - 1, 0)
            weight = (sums[first[1:]] - sums[first[:-1]]) // np.maximum(n_features, 1)
            yield pa.RecordBatch.from_arrays([batch.column("key"), *map(pa.array, (n_words, n_features, weight))],
                                             ["key", "n_words", "n_features", "weight"])

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    rows = rows.mapInArrow(weighed, f"key {kind}, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(even)))
    return rows.select(F.col("key").alias(key), "n_words", "n_features", "weight", (F.col("weight") + noise).alias("score"))


def ranked(documents: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text",
           buckets: int = 10_000, seed: int = 7, percent: int = 25, least_words: int = 20) -> DataFrame:
    """The result of ``scored`` with each document's ``rank`` in the draw, which takes
    ``percent`` of the documents with at least ``least_words`` words, rounded down. The
    highest scores are drawn, of equal ones the smaller key. Others have no rank."""
    spark, path = documents.sparkSession, f"{job_folder(documents.sparkSession, 'resampling')}/scores"
    rows = scored(documents, target, key, text, buckets, seed)
    rows.write.parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)
    takes_part = F.col("n_words") >= least_words
    # scores are whole numbers, most within some ten thousand, so this is a short list
    counts = sorted(rows.where(takes_part).groupBy("score").count().collect(), reverse=True)
    size, before, places = sum(r["count"] for r in counts) * percent // 100, 0, []
    for row in counts:
        if before < size:
            places.append((row["score"], before))
            before += row["count"]
    if not places:
        return rows.withColumn("rank", F.lit(None).cast("long"))
    lowest = places[-1][0]
    order = F.row_number().over(Window.partitionBy("score").orderBy(F.col(key).asc_nulls_last()))
    drawn = (rows.where(takes_part & (F.col("score") >= lowest))
             .join(F.broadcast(spark.createDataFrame(places, "score long, before long")), "score")
             .withColumn("rank", F.col("before") + order))
    drawn = drawn.select(*rows.columns, F.when(F.col("rank") <= size, F.col("rank")).alias("rank"))
    rest = rows.where(~takes_part | (F.col("score") < lowest)).withColumn("rank", F.lit(None).cast("long"))
    return drawn.unionByName(rest)


def resampled(documents: DataFrame, target: DataFrame, key: str = "doc_id", **settings) -> DataFrame:
    """The drawn documents with all their columns; ``settings`` are those of ``ranked``.
    Rows with a key that was drawn stay together; those without a key are left out."""
    drawn = ranked(documents, target, key, **settings).where("rank is not null").select(key).distinct()
    return documents.join(drawn, key, "left_semi").select(documents.columns)


def document_draw(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of all documents so that they resemble ``benchmark``."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return ranked(documents, spark.read.parquet(f"{folder}/benchmark.parquet")).select(
        "doc_id", "n_features", "weight", "score", "rank")
