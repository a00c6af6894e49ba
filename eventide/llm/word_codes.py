"""Token ids of texts through a table of distinct words.

A byte-level BPE tokenizer never merges across the edge between a character
and the white space after it. Cutting texts there gives words that can be
encoded on their own; each distinct word is encoded once, and the ids of a text
are the ids of its words in order.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from eventide.llm.text_batches import text_bytes
from eventide.llm.word_tables import Words, distinct_words

# Kinds of bytes: visible ASCII, letters of ASCII, and marks that end a clause.
_VISIBLE = (np.arange(256) > 0x20) & (np.arange(256) < 0x7F)
_LETTER = np.array([b < 0x80 and chr(b).isalpha() for b in range(256)])
_STOP = np.isin(np.arange(256), list(b",.;:!?"))
_GAP = np.isin(np.arange(256), list(b" \n"))

_CODERS: dict[str, WordCoder] = {}


def read_tokenizer(spark: SparkSession, path: str):
    """The tokenizer file as a broadcast text, so executors need no such file."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def word_cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions that start a word: those of texts; each space or line feed right
    after a visible ASCII character or a letter of U+00C0 to U+00FF; and each
    stop mark right after a letter of ASCII. No token crosses these."""
    start = np.zeros(len(data) + 1, bool)
    if len(data):
        before = _VISIBLE[data]
        before[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80)
        start[1:-1] = (_GAP[data[1:]] & before[:-1]) | (_STOP[data[1:]] & _LETTER[data[:-1]])
    start[offsets] = True
    return np.flatnonzero(start)


class WordCoder:
    """Encodes texts with the tokenizers library, each distinct word once."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use all cores already
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.piece_sizes = pc.binary_length(pieces(definition)).to_numpy()

    @classmethod
    def of(cls, definition: str) -> WordCoder:
        """The coder of this Python process for a tokenizer definition."""
        if definition not in _CODERS:
            _CODERS.clear()
            _CODERS[definition] = cls(definition)
        return _CODERS[definition]

    def word_ids(self, words: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of some words in a row, where those of each word start, and
        how many there are.

        Words that begin with a space or line feed, and end so that the next one is
        cut off (see ``word_cuts``), come apart again when they are encoded as one
        text, which takes less time than word by word.
        """
        data, offsets = text_bytes(words)
        first, last = offsets[:-1], np.maximum(offsets[1:] - 1, 0)
        plain = np.diff(offsets) > 1
        end = data[last[plain]]
        plain[plain] = _GAP[data[first[plain]]] & (_VISIBLE[end] | ((data[last[plain] - 1] == 0xC3) & (end >= 0x80)))
        joined, ends = text_bytes(words.filter(pa.array(plain)))
        edges = ends[np.arange(0, len(ends) + 1000, 1000).clip(max=len(ends) - 1)]
        parts = []
        for a, b in zip(edges[:-1], edges[1:]):
            code = self.tokenizer.encode_batch_fast([str(memoryview(joined[a:b]), "utf-8")], add_special_tokens=False)[0]
            parts.append(np.array(code.ids, np.uint32))
        others = words.filter(pa.array(~plain))
        for at in range(0, len(others), 1000):
            codes = self.tokenizer.encode_batch_fast(others[at:at + 1000].to_pylist(), add_special_tokens=False)
            parts += [np.array(code.ids, np.uint32) for code in codes]
        ids = np.concatenate(parts or [np.zeros(0, np.uint32)])
        # the bytes of the pieces so far tell where each word ends
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        stops = np.searchsorted(np.cumsum(self.piece_sizes[ids]), np.cumsum(np.diff(offsets)[order]), side="right")
        starts, counts = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        counts[order] = np.diff(stops, prepend=0)
        starts[order] = stops - counts[order]
        return ids, starts, counts

    def ids(self, words: pa.Array) -> pa.ListArray:
        """The ids of each word."""
        ids, starts, counts = self.word_ids(words.cast(pa.large_string()))
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = ids[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], counts)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32)))

    def count(self, column: pa.Array) -> np.ndarray:
        """The number of ids of each text."""
        word_of, words, first = byte_words(column)
        counts = self.word_ids(words)[2]
        return np.diff(np.concatenate([[0], np.cumsum(counts[word_of])])[first])


def byte_words(column: pa.Array) -> Words:
    """The words of texts that a byte-level tokenizer encodes apart."""
    return distinct_words(column, word_cuts)


def pieces(definition: str) -> pa.Array:
    """The bytes that each id stands for, by id. Byte-level vocabularies write
    each byte as a printable character: its own where it has one, else one of
    the characters from U+0100 on, in order."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(0x100 + n): b for n, b in enumerate(hidden)}
    parts = json.loads(definition)
    out = {i: bytes(byte_of[c] for c in word) for word, i in parts["model"]["vocab"].items()}
    out |= {t["id"]: t["content"].encode() for t in parts.get("added_tokens", [])}
    return pa.array([out.get(i, b"") for i in range(max(out) + 1)], pa.large_binary())
