"""SentencePiece ids of texts, and back, through a table of distinct marked words.

SentencePiece writes each space as a marker, and adds one in front of a text. No
piece of the vocabulary runs from another character into a marker, so a text can
be cut in front of its markers and each marked word segmented on its own, through
a table of distinct words (see ``word_tables``).
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType
from sentencepiece import sentencepiece_model_pb2

from eventide.llm.bpe import replaced, swap_column
from eventide.llm.text_batches import slices
from eventide.llm.word_tables import BLOCK, SHARED_BYTES, WordTable, Words, distinct_words, frequent_words

MARKER = "▁"

_SEGMENTERS: dict[bytes, Segmenter] = {}


class Segmenter:
    """The sentencepiece library on words that begin with one space."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.marker_id = self.library.piece_to_id(MARKER)

    @classmethod
    def of(cls, model: bytes) -> Segmenter:
        """The segmenter of this Python process for a model."""
        if model not in _SEGMENTERS:
            _SEGMENTERS.clear()
            _SEGMENTERS[model] = cls(model)
        return _SEGMENTERS[model]

    def ids(self, words: pa.Array) -> pa.ListArray:
        """The ids of each word. The library adds the first marker itself, but
        not to an empty text, so a lone space is that marker's id."""
        coded = self.library.encode([word[1:] for word in words.to_pylist()], num_threads=1)
        coded = [ids or [self.marker_id] for ids in coded]
        ends = np.cumsum([0, *map(len, coded)])
        flat = np.fromiter(chain.from_iterable(coded), np.int32, ends[-1])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def check_model(path: str) -> bytes:
    """Read a model file and make sure that words can be segmented on their own."""
    with open(path, "rb") as file:
        content = file.read()
    model = sentencepiece_model_pb2.ModelProto.FromString(content)
    rules = model.normalizer_spec
    apart = rules.add_dummy_prefix and rules.escape_whitespaces and not rules.remove_extra_whitespaces
    crossing = any(MARKER in piece.piece.lstrip(MARKER) for piece in model.pieces)
    if not apart or rules.precompiled_charsmap or crossing or model.trainer_spec.treat_whitespace_as_suffix:
        raise ValueError(f"words of this model depend on the text around them: {path}")
    return content


def marked_words(column: pa.Array) -> Words:
    """The marked words of texts. A word starts at the start of its text, and at a
    space right after anything but a space or marker."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    nothing, space = (pa.scalar(s, pa.large_string()) for s in ("", " "))
    column = pc.if_else(pc.equal(column, nothing), nothing, pc.binary_join_element_wise(nothing, column, space))
    return distinct_words(column, _marked_cuts)


def _marked_cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    start = np.zeros(len(data) + 1, bool)
    # 0x81 is the last byte of a marker, and of some letters, after which a cut is left out
    start[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20) & (data[:-1] != 0x81)
    start[offsets] = True
    return np.flatnonzero(start)


def encode(texts: DataFrame, model_file: str, text: str = "text", into: str = "ids",
           shared_bytes: int = SHARED_BYTES) -> DataFrame:
    """Put the SentencePiece ids of each text (array of int) as ``into`` in place of
    the text; a column of that name is replaced. No begin or end ids are added. Null
    and empty texts have no ids. Repeated rows stay. ``shared_bytes`` bounds the table
    of frequent words that every task gets; results don't depend on it."""
    spark = texts.sparkSession
    model = spark.sparkContext.broadcast(check_model(model_file))
    ids_of = lambda words: Segmenter.of(model.value).ids(words)
    shared = frequent_words(texts, text, marked_words, ids_of, shared_bytes)

    def run(batches):
        table = WordTable(shared)
        for batch in slices(batches, text, BLOCK):
            flat, first = table.encode(marked_words(batch.column(text)), ids_of)
            column = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(flat, pa.int32()))
            yield swap_column(batch, text, into, column)

    return texts.mapInArrow(run, replaced(texts.schema, text, into, ArrayType(IntegerType())))


def decode(coded: DataFrame, model_file: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Put the text that each array of ids stands for as ``into`` in place of the
    ids; a column of that name is replaced. Null and empty arrays give an empty text."""
    model = coded.sparkSession.sparkContext.broadcast(check_model(model_file))

    def run(batches):
        library = Segmenter.of(model.value).library
        for batch in slices(batches, ids, BLOCK):
            column = batch.column(ids)
            flat, sizes = column.flatten().to_numpy(), column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            stops = np.concatenate([[0], np.cumsum(sizes)])
            texts = [library.decode(flat[a:b].tolist()) if b > a else "" for a, b in zip(stops[:-1], stops[1:])]
            yield swap_column(batch, ids, into, pa.array(texts, pa.string()))

    return coded.mapInArrow(run, replaced(coded.schema, ids, into, StringType()))


def encoded_documents(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Encode and decode every document: the number of ids, and SHA-256 digests of
    the ids (decimal, joined by commas) and of the decoded text."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    coded = encode(documents, model_file).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"))
    return decode(coded, model_file).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
