"""Marked-word encoding against the sentencepiece library on whole texts. All
texts here are made up for the tests."""

import os
import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from eventide.llm import marked_words

ODD = ["", None, " ", "  ", "a ", " a", "two  spaces   three ", "▁", "a▁b ▁ c▁ d", "<s> </s><unk>", "tab\tnew\r\nline  \n", "é à ñ",
       "日本語 テキスト", "a\x00b \x01", "x" * 4000, "word " * 3000, "𝔘 👩‍👩‍👧 ok", " lead", "end▁", "ā ﾁ Á x"]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def made_up():
    rng = random.Random(3)
    return ["".join(rng.choice(["  ", " ", "a", "the", "▁", "é", "\n", "zq", "日", "1", "."]) for _ in range(rng.randrange(60)))
            for _ in range(400)]


@pytest.mark.parametrize("shared", [0, 3000, 24 << 20])
def test_ids_and_texts_equal_the_library(spark, model, shared):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    values = ODD + made_up()
    # a repeated row, a null id, and columns named like results
    rows = [(i, t, 7, "kept") for i, t in enumerate(values)] + [(3, values[3], 7, "kept"), (None, "no id", 1, "x")]
    texts = spark.createDataFrame(rows, "doc_id long, text string, ids int, word string").repartition(3)
    coded = marked_words.encode(texts, model, shared_bytes=shared)
    assert coded.columns == ["doc_id", "word", "ids"] and coded.count() == len(rows)
    for row in coded.where("doc_id is not null").collect():
        assert row.ids == library.encode(values[row.doc_id] or ""), repr(values[row.doc_id])
    for row in marked_words.decode(coded, model).where("doc_id is not null").collect():
        assert row.decoded == (library.decode(library.encode(values[row.doc_id])) if values[row.doc_id] else "")


def test_no_texts(spark, model):
    coded = marked_words.encode(spark.createDataFrame([], "text string"), model)
    assert marked_words.decode(coded, model).collect() == []
    nulls = spark.createDataFrame([(None,), ([],)], "ids array<int>")
    assert [r.decoded for r in marked_words.decode(nulls, model).collect()] == ["", ""]


def test_refuses_models_whose_words_depend_on_each_other(tmp_path, model):
    with open(model, "rb") as file:
        changed = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    changed.pieces.add(piece="of▁the", score=-1)
    path = tmp_path / "crossing.model"
    path.write_bytes(changed.SerializeToString())
    with pytest.raises(ValueError):
        marked_words.check_model(str(path))
