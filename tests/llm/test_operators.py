"""Corpus operators against brute-force versions, exact round trips and held-out
accuracy. All texts here are made up for the tests."""

import os
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from eventide.llm import (bpe, entropy_coder, language, licences, mixing, near_duplicates, neighbours, quality,
                          token_counts, token_files, toxicity)
from eventide.llm.text_batches import slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = ["", None, " ", "  two  spaces \n\n new ", "one", "a b c", "É,é. x  y", "tab\tnew\r\nline", "x" * 3000, "\n\n\n",
       "it's <|endoftext|> done<|endoftext|>", "end ", "日本語 テキスト。 ok", "1,234.5!?;: 'll 've", "a\x00b \x01 c", "word " * 500]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(tokenizer):
    return Tokenizer.from_file(tokenizer)


def table(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def texts(spark, values=ODD):
    # repeated rows, a null id, and columns that are named like results
    rows = [(i, t, 7, "kept") for i, t in enumerate(values)]
    return table(spark, [*rows, rows[3], (None, "no id", 1, "x")], "doc_id long, text string, ids int, n_tokens string")


def test_codes_equal_the_library_and_come_back(spark, tokenizer, library):
    for shared_bytes in (0, 300, 1 << 20):  # no word in the shared table, some, all
        coded = bpe.encode(texts(spark), tokenizer, shared_bytes=shared_bytes)
        assert coded.columns == ["doc_id", "n_tokens", "ids"]
        for row in coded.where("doc_id is not null").collect():
            assert row.ids == library.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids, ODD[row.doc_id]
    back = {r.doc_id: r.decoded for r in bpe.decode(coded, tokenizer).where("doc_id is not null").collect()}
    assert back == {i: t or "" for i, t in enumerate(ODD)}


def test_broken_bytes_decode_as_replacements(spark, tokenizer, library):
    ids = library.encode("é", add_special_tokens=False).ids + library.encode("日", add_special_tokens=False).ids[:1]
    row = bpe.decode(table(spark, [(ids,), (None,), ([],)], "ids array<int>"), tokenizer).collect()
    assert [r.decoded for r in row] == [library.decode(ids), "", ""]


def test_batches_are_cut_by_bytes_and_by_ids():
    batch = pa.RecordBatch.from_pydict({"text": ["ab", None, "cde", "f" * 9, ""], "ids": [[1, 2], None, [3, 4, 5], [6] * 9, []]})
    for column in ("text", "ids"):
        assert [part.num_rows for part in slices([batch], column, 4)] == [2, 1, 1, 1]


def test_token_counts(spark, tokenizer, library):
    for size in (16, 1 << 20):  # small batches cut the long texts
        counted = token_counts.count_tokens(texts(spark), tokenizer, batch_bytes=size).where("doc_id is not null")
        for row in counted.collect():
            assert row.n_tokens == len(library.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids)


def test_token_files_keep_order_and_ids(spark, tokenizer, library, scratch_dir):
    token_files.write_token_files(texts(spark), f"{scratch_dir}/tokens", tokenizer, 2)
    rows = token_files.read_token_files(spark, f"{scratch_dir}/tokens").orderBy("start").collect()
    ids = [r.doc_id for r in rows]
    assert ids == [None, *sorted([*range(len(ODD)), 3])]
    at = 0
    for row in rows:
        expected = library.encode("no id" if row.doc_id is None else ODD[row.doc_id] or "", add_special_tokens=False).ids + [2]
        assert row.start == at and list(np.frombuffer(row.ids, "<u4")) == expected
        at += len(expected)


@pytest.mark.parametrize("size", [0, 1, 1000, 5000])
def test_entropy_coder_round_trip(size):
    ids = (np.random.default_rng(size).pareto(0.5, size) % 60_000).astype(np.uint32)
    coded = entropy_coder.encode_blocks(ids, 1024)
    assert (entropy_coder.decode_blocks(coded, 1024, size) == ids).all()
    if size:
        coded["checksums"] = coded["checksums"] + np.uint32(1)
        with pytest.raises(ValueError):
            entropy_coder.decode_blocks(coded, 1024, size)


def test_languages_of_held_out_texts(spark):
    words = {"en": "the of and that with from this have which their", "de": "der die und nicht mit sich auch eine werden haben"}
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(rng.choice(words[lang].split(), 30)), lang) for i, lang in enumerate(["en", "de"] * 150)]
    model = language.train(table(spark, rows[:200], "doc_id long, text string, lang string"))
    rest = [*rows[200:], (900, None, None), (901, "12 !", None)]
    found = language.identify(table(spark, rest, "doc_id long, text string, lang string"), model).toPandas().set_index("doc_id")
    assert (found.lang_pred[:100] == found.lang[:100]).all() and found.score.between(0, 1).all()
    assert list(found.lang_pred[100:]) == ["und", "und"] and not found.accepted[100:].any()
    nothing = language.identify(table(spark, rest, "doc_id long, text string, lang string"), None)
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_toxic_words_raise_the_severity(spark):
    rng = np.random.default_rng(2)
    plain, bad = [f"word{c}" for c in "abcdefghijklmnop"], ["zorkish", "vilepest", "grumbolt"]  # invented insults
    rows, flags = [], []
    for i in range(400):
        toxic = i % 4 == 0
        rows.append((i, " ".join([*rng.choice(plain, 30), *rng.choice(bad, 1 + i % 9 if toxic else 0)])))
        flags.append((i, int(toxic)))
    documents = table(spark, [*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = table(spark, [*flags[:300], (5, None)], "doc_id long, toxic int")
    graded = toxicity.grade(documents, toxicity.train(documents, labels)).toPandas().set_index("doc_id")
    assert list(graded.kept[:400]) == [not toxic for _, toxic in flags] and graded.kept[400:].all()
    assert graded.severity[8] > graded.severity[0] > graded.severity[1]
    unfitted = toxicity.grade(documents, toxicity.train(documents, labels.limit(0)))
    assert unfitted.where("kept").count() == 402


def test_long_texts_are_graded_by_their_worst_stretch(spark):
    rng = np.random.default_rng(8)
    plain, bad = [f"word{c}" for c in "abcdefghijklmnop"], ["zorkish", "vilepest", "grumbolt"]  # invented insults

    def text(size, every):  # an insult after every so many words
        words = rng.choice(plain, size)
        words[every // 2::every] = rng.choice(bad, len(words[every // 2::every]))
        return " ".join(words)

    rows = [(i, text(300, 50) if i % 4 == 0 else text(4000, 500) if i % 40 == 1 else text(300, 1000)) for i in range(400)]
    labels = table(spark, [(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.train(table(spark, rows, "doc_id long, text string"), labels)
    new = [(0, text(20_000, 500)), (1, text(300, 50)), (2, f"{text(10_000, 20_000)} {text(300, 50)} {text(10_000, 20_000)}")]
    graded = toxicity.grade(table(spark, new, "doc_id long, text string"), model).orderBy("doc_id").collect()
    assert [r.kept for r in graded] == [True, False, False]


def quality_measures(text):
    words = WORD.findall(text or "")
    seen, repeated = {}, set()
    for i in range(len(words) - 4):
        seen.setdefault(tuple(words[i:i + 5]), []).append(i)
    for places in seen.values():
        if len(places) > 1:
            repeated.update(p + k for p in places for k in range(5))
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_quality_measures_and_verdicts(spark, scratch_dir):
    rng = np.random.default_rng(3)
    vocabulary = ["".join(rng.choice(list("abcdeft"), n)) for n in rng.integers(2, 9, 300)]
    clean = [". ".join(" ".join(rng.choice(vocabulary, 12)) for _ in range(6)) + "." for _ in range(150)]
    junk = [" ".join(w + "%%%" for w in rng.choice(vocabulary, 40)) for _ in range(20)]
    loops = ["a b c d e f a b c d e x", "r s t u v r s t u v r s t u v", "same line\nsame line\n\nsame line\nother"]
    values = [*clean, *junk, *loops, *ODD]
    measured = quality.measure(table(spark, list(enumerate(values)), "doc_id long, text string"))
    judged = quality.judge(measured, quality.fit(measured, f"{scratch_dir}/votes")).select("row.doc_id", "*").toPandas()
    for row in judged.itertuples():
        assert quality_measures(values[row.doc_id]) == (
            row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words), values[row.doc_id]
    kept = judged.set_index("doc_id").kept
    assert kept[:150].all() and not kept[150:170].any()
    assert quality.good_documents(texts(spark).limit(0)).count() == 0


def test_near_duplicates_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    values = list(ODD)
    for _ in range(12):
        base = [f"w{n}" for n in rng.integers(0, 5000, 120)]
        for changes in (0, 0, 1, 2, 3, 4, 5, 6, 8):  # similarities on both sides of the limit
            copy = list(base)
            for at in rng.integers(0, 120, changes):
                copy[at] = f"new{rng.integers(0, 9999)}"
            values.append(" ".join(copy))
    sets, group = [], list(range(len(values)))
    for text in values:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    for a in range(len(values)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = [(i, t, "x") for i, t in enumerate(values)]
    documents = table(spark, [*rows, (None, values[20], "x")], "doc_id long, text string, node string")
    found = near_duplicates.near_duplicates(documents, words=4).toPandas()
    assert found[found.doc_id.isna()].kept.all()
    found = found.dropna(subset="doc_id").set_index("doc_id").sort_index()
    assert list(found.component_id) == group and list(found.n_shingles) == [len(s) for s in sets]
    assert near_duplicates.near_duplicates(documents.limit(0)).count() == 0


def test_near_duplicates_among_texts_of_one_template(spark):
    rng = np.random.default_rng(9)

    def changed(words, run):  # other words in one place
        at = rng.integers(0, len(words) - run)
        return [*words[:at], *(f"new{n}" for n in rng.integers(0, 10**9, run)), *words[at + run:]]

    template = [f"w{n}" for n in range(200)]
    values = [changed(template, 12) for _ in range(1500)]  # about 0.74 alike
    values += [changed(words, 18) for words in values[:800]]  # each at least 0.8 like its original
    sets = [{tuple(v[i:i + 4]) for i in range(197)} for v in values]
    documents = table(spark, [(i, " ".join(v)) for i, v in enumerate(values)], "doc_id long, text string")
    group = near_duplicates.near_duplicates(documents, words=4).toPandas().set_index("doc_id").component_id
    pairs = [(i, 1500 + i) for i in range(800)]
    assert all(len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) for a, b in pairs)
    assert [p for p in pairs if group[p[0]] != group[p[1]]] == []


def test_counts_of_shingles_take_little_driver_memory(spark):
    shingles = np.sort(np.random.default_rng(6).integers(0, 2**64, 400_000, dtype=np.uint64)).tobytes()
    sets = table(spark, [(1, 1, shingles), (2, 2, shingles)], "node long, group long, shingles binary")
    setting = "spark.sql.execution.arrow.pyspark.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # Spark's default
    tracemalloc.start()
    try:
        rarest = near_duplicates._rarest(sets, 80)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
        spark.conf.set(setting, before)
    assert peak < 32 << 20
    assert rarest.count() == 2 * 80_001


def test_mix_comes_near_its_targets(spark):
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(["w"] * int(n)), s) for i, (n, s) in enumerate(zip(rng.integers(0, 40, 3000), rng.choice(["a", "b", "c", None], 3000, p=[.6, .2, .15, .05])))]
    documents = table(spark, [*rows, rows[0], (None, None, "a")], "doc_id long, text string, source string")
    taken, again = (mixing.copies(documents).toPandas().sort_values(["doc_id", "code"], ignore_index=True) for _ in range(2))
    assert len(taken) == 3002 and taken.copies.between(0, 3).all()
    assert taken.equals(again)
    for (size, target), part in taken.groupby(["source_size", "target"]):
        assert target <= 3 * size and abs((part["size"] * part.copies).sum() - target) <= 40
    assert taken.groupby("source_size").target.first().sum() == pytest.approx(taken["size"].sum())
    mixed = mixing.mixed(documents)
    assert mixed.columns == documents.columns and abs(mixed.count() - taken.copies.sum()) <= 2
    assert mixing.copies(documents.limit(0)).count() == 0


def test_neighbours_find_most_true_ones(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[100:600] = vectors[100]  # a large group of equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16), (9004, [1.0])]
    base = table(spark, [*rows, *odd], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(base, base.where("vec_id % 20 = 0"), k=10, list_size=100).toPandas()
    assert found.query_id.nunique() == 150 and (found.groupby("query_id").size() == 10).all()
    hits = 0
    for query, part in found.groupby("query_id"):
        scores = (vectors * vectors[query]).sum(1)
        order = [i for i in np.lexsort([np.arange(3000), -scores]) if i != query][:10]
        hits += len(set(order) & set(part.vec_id))
        assert np.allclose(part.sort_values("rank").score, scores[part.sort_values("rank").vec_id])
    assert hits >= 0.9 * 1500
    assert neighbours.nearest_neighbours(base.limit(0), base).count() == 0


def test_neighbours_are_found_among_many_lists(spark):
    vectors = np.random.default_rng(10).normal(size=(20_000, 32))
    vectors /= np.sqrt((vectors**2).sum(1))[:, None]
    base = table(spark, [(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(base, base.where("vec_id % 100 = 0"), k=10, list_size=20, width=16).toPandas()
    hits = 0
    for query, part in found.groupby("query_id"):
        hits += len(set(np.argsort(-(vectors @ vectors[query]))[1:11]) & set(part.vec_id))
    assert hits >= 0.9 * 2000


def test_walk_over_centroids_finds_the_nearest():
    sample = np.random.default_rng(11).normal(size=(6000, 12))
    graph = neighbours.CentroidGraph.fit(sample, 1500, rounds=3)
    found, far = graph.walk(sample[:1000], 4, 32)
    exact = neighbours.squared(sample[:1000], graph.centroids)
    assert (found[:, 0] == exact.argmin(1)).mean() >= 0.95
    assert np.allclose(far**2, np.take_along_axis(exact, found, 1))


def test_neighbours_with_ties_repeated_rows_and_other_columns(spark):
    rows = [(i, [1.0, 0.0], 1, 2) for i in range(30)] + [(100, [2.0, 0.0], 1, 2)]
    base = table(spark, rows + rows, "vec_id long, embedding array<double>, score int, list int")
    found = neighbours.nearest_neighbours(base, base.where("vec_id = 5"), k=6, list_size=4).collect()
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"])] == [100, 0, 1, 2, 3, 4]


def test_columns_named_like_results(spark):
    rows = table(spark, [(i, t, 0.5, "x", 1, True) for i, t in enumerate(["good words here", None, ""])] * 2,
                 "doc_id long, text string, score double, lang_pred string, grade int, kept boolean")
    found = language.identify(rows, None)
    assert found.columns == ["doc_id", "grade", "kept", "lang_pred", "score", "accepted"] and found.where("lang_pred = 'und'").count() == 6
    labels = table(spark, [(0, 0, 0)], "doc_id long, quality int, toxic int")
    graded = toxicity.grade(rows, toxicity.train(rows, labels))
    assert graded.columns == ["doc_id", "score", "lang_pred", "severity", "grade", "kept"] and graded.count() == 6


def test_licences_are_found_and_inherited(spark):
    rows = [("LICENSE", "Released under the MIT License."), ("a/LICENSE.txt", "Licensed under the Apache License, Version 2.0."),
            ("a/b/x.py", "print(1)"), ("c/y.py", None), ("a/z.py", "code\n# Licensed under CC BY-NC 4.0.\nmore"), (None, "x")]
    files = table(spark, [(*row, 1) for row in rows], "path string, text string, licence int")
    found = {r.path: (r.licence, r.origin) for r in licences.licences(files).collect()}
    assert found == {"LICENSE": ("MIT", "LICENSE"), "a/LICENSE.txt": ("Apache-2.0", "a/LICENSE.txt"), None: (None, None),
                     "a/b/x.py": ("Apache-2.0", "a/LICENSE.txt"), "c/y.py": ("MIT", "LICENSE"), "a/z.py": ("CC-BY-NC-4.0", "a/z.py")}


def test_licences_in_short_headers_and_long_paragraphs(spark):
    other = "this module reads the tables of the shop and writes a summary of each day for the people who plan the next one"
    rows = [("LICENSE", "Released under the MIT License."), ("a.py", "# SPDX-License-Identifier: Apache-2.0\ncode"),
            ("b.py", "// SPDX-License-Identifier: ISC"), ("c.py", "/* SPDX-License-Identifier: GPL-3.0-only */"),
            ("d.py", f"{other} {other}. Licensed under the Apache License, Version 2.0. {other} {other}"), ("e.py", other)]
    found = {r.path: r.licence for r in licences.licences(table(spark, rows, "path string, text string")).collect()}
    assert found == {"LICENSE": "MIT", "a.py": "Apache-2.0", "b.py": "ISC", "c.py": "GPL-3.0", "d.py": "Apache-2.0", "e.py": "MIT"}


def test_licences_are_told_apart_by_version(spark):
    gnu = ("# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU {} as published by\n"
           "# the Free Software Foundation; either version {} of the License, or\n# (at your option) any later version.")
    rows = [("gpl2", gnu.format("General Public License", "2")), ("gpl3", gnu.format("General Public License", "3")),
            ("lgpl", gnu.format("Lesser General Public License", "2.1")), ("agpl", gnu.format("Affero General Public License", "3")),
            ("short", "Licensed under the GPL version 2"), ("by", "Licensed under CC BY 4.0."), ("nc", "Licensed under CC BY-NC 4.0."),
            ("isc", "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted"),
            ("none", "This file is not licensed under the MIT License."), ("unclear", "See the GNU General Public License.")]
    found = {r.path: r.licence for r in licences.licences(table(spark, rows, "path string, text string")).collect()}
    assert found == {"gpl2": "GPL-2.0", "gpl3": "GPL-3.0", "lgpl": "LGPL-2.1", "agpl": "AGPL-3.0", "short": "GPL-2.0", "by": "CC-BY-4.0",
                     "nc": "CC-BY-NC-4.0", "isc": "ISC", "none": None, "unclear": None}
    assert licences.licences(table(spark, [], "path string, text string")).count() == 0
