"""Importance resampling against a plain version that hashes feature by feature.
All texts here are made up for the tests."""

import hashlib
import math
import re
import string
import zlib
from collections import Counter

import numpy as np

from eventide.llm import resampling

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def buckets_of(text, buckets):
    words = WORD.findall((text or "").translate(LOWER))
    return len(words), [zlib.crc32(f.encode()) % buckets for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain(documents, target, buckets, percent=25, least=20):
    all_documents = Counter(b for _, t in documents for b in buckets_of(t, buckets)[1])
    all_target = Counter(b for t in target for b in buckets_of(t, buckets)[1])
    total, total_target = sum(all_documents.values()), sum(all_target.values())
    gain = [math.floor(1000 * math.log((all_target[b] + 1) * (total + buckets) / ((all_documents[b] + 1) * (total_target + buckets))))
            for b in range(buckets)]
    rows, draw = {}, []
    for key, text in documents:
        n_words, found = buckets_of(text, buckets)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[key] = [len(found), weight, score, None]
        if n_words >= least:
            draw.append((-score, key))
    for rank, (_, key) in enumerate(sorted(draw)[:len(draw) * percent // 100], 1):
        rows[key][3] = rank
    return rows


def test_equals_plain_resampling(spark):
    rng = np.random.default_rng(8)
    vocabulary = ["Apple", "pear", "x1", "été", "日本", "b-c", "don't", "long" * 30, "Ünder", "\x00nul", "two\nlines", "ß"]
    texts = [" ".join(rng.choice(vocabulary, rng.integers(0, 70))) for _ in range(500)]
    texts += ["", None, "...", "one", "a b", "y" * 5000, "w " * 20000] + ["same text of exactly twenty words " + "w " * 14] * 9
    documents = list(enumerate(texts))
    target = ["apple pear apple pear", None, "été 日本 x1"]
    table = spark.createDataFrame([(i, t, 0, "x") for i, t in documents], "doc_id long, text string, rank int, key string").repartition(5)
    found = resampling.ranked(table, spark.createDataFrame([(t,) for t in target], "text string"), buckets=97)
    rows = {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found.collect()}
    assert rows == plain(documents, target, 97)


def test_drawn_documents_resemble_the_target(spark):
    texts = [("near " if i % 4 == 0 else "far ") * 30 for i in range(800)]
    table = spark.createDataFrame([(i, t, i % 4) for i, t in enumerate(texts)], "doc_id long, text string, kind int")
    drawn = resampling.resampled(table, spark.createDataFrame([("near near",)], "text string"))
    assert drawn.columns == table.columns and drawn.count() == 200
    assert drawn.where("kind = 0").count() > 120


def test_empty_tables_null_keys_and_repeated_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.ranked(none, none).collect() == []
    odd = spark.createDataFrame([(None, "w " * 30), (1, "w " * 30), (1, "w " * 30), (2, None)], "doc_id long, text string")
    rows = resampling.ranked(odd, none, percent=100).collect()
    assert len(rows) == 4 and sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3]
