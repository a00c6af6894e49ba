"""Byte-pair encoding of texts to token ids, and back.

Texts are split into words, and Spark builds a table of the distinct words of all
texts, each encoded once (see ``word_tables``). Ids go back to every position of a
word by its place in that table. Decoding joins each id with its piece the same
way. Texts themselves are never shuffled, and memory is bounded by the block, the
table and the tokenizer.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from eventide.llm.text_batches import slices
from eventide.llm.word_codes import WordCoder, byte_words, pieces, read_tokenizer
from eventide.llm.word_tables import BLOCK, SHARED_BYTES, WordTable, frequent_words


def replaced(schema: StructType, old: str, name: str, kind) -> StructType:
    """The schema without ``old``, and with ``name`` as its last field."""
    return StructType([f for f in schema.fields if f.name not in (old, name)] + [StructField(name, kind)])


def swap_column(batch: pa.RecordBatch, old: str, name: str, column: pa.Array) -> pa.RecordBatch:
    """The batch without ``old``, and with ``name`` as its last column."""
    kept = batch.drop_columns([n for n in batch.schema.names if n in (old, name)])
    return pa.RecordBatch.from_arrays([*kept.columns, column], [*kept.schema.names, name])


def encode(texts: DataFrame, tokenizer: str, text: str = "text", into: str = "ids",
           shared_bytes: int = SHARED_BYTES) -> DataFrame:
    """Put the token ids of each text (array of int) as ``into`` in place of the
    text; a column of that name is replaced. Null and empty texts have no ids. ``tokenizer`` is a
    byte-level BPE file of the tokenizers library; special tokens are found in
    texts, but none are added. ``shared_bytes`` bounds the table of frequent words
    that every task gets; results don't depend on it."""
    definition = read_tokenizer(texts.sparkSession, tokenizer)
    ids_of = lambda words: WordCoder.of(definition.value).ids(words)
    shared = frequent_words(texts, text, byte_words, ids_of, shared_bytes)

    def run(batches):
        table = WordTable(shared)
        for batch in slices(batches, text, BLOCK):
            ids, first = table.encode(byte_words(batch.column(text)), ids_of)
            column = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int32()))
            yield swap_column(batch, text, into, column)

    return texts.mapInArrow(run, replaced(texts.schema, text, into, ArrayType(IntegerType())))


def decode(coded: DataFrame, tokenizer: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Put the text that each array of token ids stands for as ``into`` in place
    of the ids; a column of that name is replaced. Bytes that are no UTF-8 become U+FFFD;
    null and empty arrays give an empty text."""
    definition = read_tokenizer(coded.sparkSession, tokenizer)

    def run(batches):
        table = pieces(definition.value)
        for batch in slices(batches, ids, BLOCK):
            column = batch.column(ids)
            flat, sizes = column.flatten(), column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            ends = np.concatenate([[0], np.cumsum(sizes)])
            found = table.take(flat)
            at = np.frombuffer(found.buffers()[1], np.int64)[:len(found) + 1]
            whole = memoryview(found.buffers()[2]) if found.buffers()[2] else b""
            texts = [str(whole[at[a]:at[b]], "utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])]
            yield swap_column(batch, ids, into, pa.array(texts, pa.string()))

    return coded.mapInArrow(run, replaced(coded.schema, ids, into, StringType()))


def encoded_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document: the number of ids, and SHA-256 digests
    of the ids (decimal, joined by commas) and of the decoded text, by which
    encoded corpora are compared without moving them."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    coded = encode(documents, tokenizer).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"))
    return decode(coded, tokenizer).select(
        "doc_id", "n_tokens", "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"))
