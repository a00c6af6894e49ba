"""Token counts of texts, without keeping the tokens.

Arrow functions encode batches of texts that are balanced by bytes and return
lengths only. A long text is cut at boundaries that no token can cross, so it
is spread over several batches and its counts are added up.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from eventide.llm.bpe import replaced, swap_column
from eventide.llm.text_batches import slices, text_bytes
from eventide.llm.word_codes import WordCoder, read_tokenizer, word_cuts


def balanced(column: pa.Array, size: int) -> list[tuple[pa.Array, np.ndarray]]:
    """Cut texts into batches of about ``size`` bytes each. Every batch comes
    with the text that each of its parts belongs to."""
    data, offsets = text_bytes(column)
    cuts = word_cuts(data, offsets)
    edges = cuts[np.unique(np.searchsorted(cuts, np.arange(0, len(data) + size, size)).clip(max=len(cuts) - 1))]
    out = []
    for start, end in zip(edges[:-1], edges[1:]):
        inner = offsets[(offsets > start) & (offsets < end)]
        at = np.unique(np.concatenate([[start], inner, [end]])).astype(np.int64)
        parts = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(data))
        out.append((parts, np.searchsorted(offsets, at[:-1], side="right") - 1))
    return out


def count_tokens(texts: DataFrame, tokenizer: str, text: str = "text", into: str = "n_tokens",
                 batch_bytes: int = 4 << 20) -> DataFrame:
    """Put the number of tokens of each text as ``into`` in place of the text; a
    column of that name is replaced. Null and empty texts have none. Special tokens are found in
    texts, but none are added."""
    definition = read_tokenizer(texts.sparkSession, tokenizer)

    def run(batches):
        coder = WordCoder.of(definition.value)
        for batch in slices(batches, text, 4 * batch_bytes):
            counts = np.zeros(batch.num_rows, np.int64)
            for parts, owner in balanced(batch.column(text), batch_bytes):
                np.add.at(counts, owner, coder.count(parts))
            yield swap_column(batch, text, into, pa.array(counts))

    return texts.mapInArrow(run, replaced(texts.schema, text, into, LongType()))


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None,
                          limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of
    ``limit`` tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return count_tokens(documents, tokenizer).withColumn("over_limit", F.col("n_tokens") > limit)
