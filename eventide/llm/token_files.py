"""Token ids of a corpus as compressed files in document order.

Each file row is a segment: some consecutive documents with one frequency table
and entropy-coded blocks (see ``entropy_coder``). Segments are written and read
in parallel; a document's place in the corpus follows from the token totals of
the parts before it.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.entropy_coder import decode_blocks, encode_blocks
from eventide.llm.text_batches import slices
from eventide.llm.word_codes import WordCoder, byte_words, read_tokenizer
from eventide.llm.word_tables import WordTable, frequent_words
from eventide.session import job_folder

BLOCK = 1024
_ARRAYS = {"symbols": "<u4", "shares": "<u4", "states": "<u8", "starts": "<u4", "words": "<u4", "checksums": "<u4"}
_SEGMENT = ("part int, before long, n_tokens long, doc_ids array<long>, sizes array<long>, "
            + ", ".join(f"{name} binary" for name in _ARRAYS))


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of every text, each followed by ``end_id``, to ``path`` in
    ascending order of ``doc_id`` (null first; rows that share an id are
    ordered by a hash of their text). Null and empty texts give the end id
    only. A range of ids is a task, and rows of one id can be in several."""
    definition = read_tokenizer(documents.sparkSession, tokenizer)
    ids_of = lambda words: WordCoder.of(definition.value).ids(words)
    shared = frequent_words(documents, "text", byte_words, ids_of)

    def run(batches):
        table, part, before = WordTable(shared), TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text", 4 << 20):
            ids, first = table.encode(byte_words(batch.column("text")), ids_of)
            ids = np.insert(ids, first[1:], end_id)
            sizes = np.diff(first) + 1
            arrays = encode_blocks(ids, BLOCK)
            yield pa.RecordBatch.from_pylist([
                {"part": part, "before": before, "n_tokens": len(ids), "doc_ids": batch.column("doc_id").to_pylist(),
                 "sizes": sizes} | {name: arrays[name].tobytes() for name in _ARRAYS}], _segment_schema())
            before += len(ids)

    order = ["doc_id", F.xxhash64("text"), F.monotonically_increasing_id()]
    ordered = documents.select("doc_id", "text", order[1].alias("h"), order[2].alias("n"))
    ordered = ordered.repartitionByRange("doc_id", "h", "n").sortWithinPartitions("doc_id", "h", "n")
    ordered.select("doc_id", "text").mapInArrow(run, _SEGMENT).write.parquet(path)


def _segment_schema() -> pa.Schema:
    return pa.schema([("part", pa.int32()), ("before", pa.int64()), ("n_tokens", pa.int64()),
                      ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
                      *((name, pa.binary()) for name in _ARRAYS)])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: ``doc_id``, ``start`` (the number of ids of all
    documents before it) and ``ids`` (little-endian unsigned 32-bit integers).
    A damaged block raises an error."""
    segments = spark.read.schema(_SEGMENT).parquet(path)
    # one row for each write task, so this window and broadcast stay small
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    earlier = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(earlier, F.lit(0)).alias("earlier"))

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch.column(name)[row] for name in batch.schema.names}
                coded = {name: np.frombuffer(one[name].as_py(), kind) for name, kind in _ARRAYS.items()}
                ids = decode_blocks(coded, BLOCK, one["n_tokens"].as_py())
                ends = np.concatenate([[0], np.cumsum(one["sizes"].values.to_numpy())])
                column = pa.BinaryArray.from_buffers(
                    pa.binary(), len(ends) - 1, [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [one["doc_ids"].values, pa.array(one["start"].as_py() + ends[:-1]), column], ["doc_id", "start", "ids"])

    placed = segments.join(F.broadcast(parts), "part").withColumn("start", F.col("before") + F.col("earlier"))
    return placed.drop("part", "before", "earlier").mapInArrow(run, "doc_id long, start long, ids binary")


def stored_documents(spark: SparkSession, folder: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents as token files under the session's checkpoint folder
    and read them back: the place, length and CRC-32 of each document's ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = job_folder(spark, "token_files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer, end_id)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
