"""A table of the words of a corpus with their token ids, shared by all tasks.

Spark counts the distinct words of all texts and encodes the frequent ones once.
Ids go back to every position of a word by its place in the table. The table is
sent to all tasks, so it holds the most frequent words up to a fixed size. A word
beyond it is rare, and is encoded once in each block of texts that has it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.text_batches import slices, span_hashes, text_bytes
from eventide.session import job_folder

SHARED_BYTES = 24 << 20
# Bytes of text, or ids, that a task works on at a time. Its arrays take many times
# as much memory, and larger blocks are no faster.
BLOCK = 1 << 20

# For each word of some texts its place in the table of distinct words, that
# table, and the first word of each text.
Words = tuple[np.ndarray, pa.Array, np.ndarray]


def distinct_words(column: pa.Array, cuts_of: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Words:
    """The words of texts; ``cuts_of`` finds where words start, given the bytes of
    the texts and where each text begins."""
    data, offsets = text_bytes(column)
    cuts = cuts_of(data, offsets)
    words = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()
    return words.indices.to_numpy(), words.dictionary, np.searchsorted(cuts, offsets)


def frequent_words(texts: DataFrame, text: str, words_of: Callable[[pa.Array], Words],
                   ids_of: Callable[[pa.Array], pa.ListArray], limit: int = SHARED_BYTES) -> Broadcast:
    """The most frequent words of all texts with their ids, together at most
    ``limit`` bytes, for ``WordTable``. Words that are equally frequent are all in
    or all out; those that occur once are out, as sharing them saves nothing."""
    def counted(batches):
        for batch in slices(batches, text, 2 * BLOCK):
            places, words, _ = words_of(batch.column(text))
            counts = np.bincount(places, minlength=len(words))
            yield pa.RecordBatch.from_arrays([words.cast(pa.string()), pa.array(counts)], ["word", "n"])

    def encoded(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("word"), ids_of(batch.column("word"))], ["word", "ids"])

    spark = texts.sparkSession
    path = f"{job_folder(spark, 'words')}/counts"
    counts = texts.select(text).mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    # a word has at most one id for each byte, and one for a marker
    counts.where("n > 1").withColumn("size", F.octet_length("word") * 5 + 12).write.parquet(path)
    words = spark.read.schema("word string, n long, size int").parquet(path)
    # frequencies in steps of an eighth, so their number is small whatever the corpus
    step = F.floor(F.log2("n") * 8)
    sizes = words.groupBy(step.alias("step")).agg(F.sum("size").alias("size")).orderBy(F.desc("step")).collect()
    total = np.cumsum([row["size"] for row in sizes])
    fitting = [row["step"] for row, sum_ in zip(sizes, total) if sum_ <= limit]
    shared = words.where(step >= min(fitting)) if fitting else words.limit(0)
    table = shared.select("word").mapInArrow(encoded, "word string, ids array<int>").toArrow().combine_chunks()
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return spark.sparkContext.broadcast(sink.getvalue().to_pybytes())


class WordTable:
    """The words of ``frequent_words`` in a task, found by their hashes."""

    def __init__(self, shared: Broadcast):
        table = pa.ipc.open_stream(shared.value).read_all().combine_chunks()
        self.words = table.column("word").combine_chunks().cast(pa.large_string())
        ids = table.column("ids").combine_chunks()
        self.ids, self.sizes = ids.flatten().to_numpy(), ids.value_lengths().to_numpy()
        hashes = _word_hashes(self.words)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]

    def find(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each word its place in the table, and whether it is there at all."""
        if not len(self.words):
            return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
        at = self.order[np.searchsorted(self.hashes, _word_hashes(words)).clip(max=len(self.order) - 1)]
        return at, pc.equal(words, self.words.take(pa.array(at))).to_numpy(zero_copy_only=False)

    def encode(self, found: Words, ids_of: Callable[[pa.Array], pa.ListArray]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some texts in a row, and where those of each text begin.
        ``ids_of`` encodes the words that the table lacks."""
        places, words, first = found
        at, known = self.find(words)
        rest = ids_of(words.filter(pa.array(~known)))
        # all ids in a row: those of the table, then those of rare words
        at[~known] = len(self.words) + np.arange(len(rest))
        ids = np.concatenate([self.ids, rest.flatten().to_numpy()])
        ends = np.cumsum(np.concatenate([[0], self.sizes, rest.value_lengths().to_numpy()]), dtype=np.int32)
        starts, counts = ends[at], ends[at + 1] - ends[at]
        stops = np.concatenate([[0], np.cumsum(counts[places])])
        # Arrow's lists hold less than 2^31 ids in a batch, so 32 bits are enough for places among them
        source = np.repeat(starts[places] - stops[:-1].astype(np.int32), counts[places])
        source += np.arange(stops[-1], dtype=np.int32)
        return ids[source], stops[first]


def _word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, computed for some words at a time to save memory."""
    parts = [np.zeros(0, np.uint64)]
    for at in range(0, len(words), 50_000):
        data, offsets = text_bytes(words[at:at + 50_000])
        parts.append(span_hashes(data, offsets[:-1], offsets[1:]))
    return np.concatenate(parts)
