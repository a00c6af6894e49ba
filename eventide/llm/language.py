"""Language identification: averaged embeddings of hashed subwords, and a
linear softmax over them.

The model is fitted on the driver to a bounded sample of labelled texts by
stochastic gradient descent. Averaging and the softmax's weights are both
linear, so the model is sent out as one score per subword and language, and a
text's scores are the means over its subwords.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.bpe import swap_column
from eventide.llm.sampling import bounded_sample
from eventide.llm.text_batches import LETTERS, slices, text_bytes

BUCKET_BITS = 16
UNKNOWN = "und"


def subwords(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all runs of 3 and 4 bytes that lie in one word or take
    in the space beside it, and where each starts."""
    data = np.where(LETTERS[data], data, 0x20).astype(np.uint64)
    data = np.concatenate([data, np.full(3, 0x20, np.uint64)])
    letter = data != 0x20
    three = (data[:-3] << np.uint64(16)) | (data[1:-2] << np.uint64(8)) | data[2:-1]
    four = (three << np.uint64(8)) | data[3:] | np.uint64(1 << 40)
    starts = [np.flatnonzero(letter[1:-2]), np.flatnonzero(letter[1:-2] & letter[2:-1])]
    codes = np.concatenate([three[starts[0]], four[starts[1]]]) * np.uint64(0x9E3779B97F4A7C15)
    return (codes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.concatenate(starts)


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # by language and bucket
    bias: np.ndarray
    scale: float  # makes probabilities match the accuracy on texts not trained on
    accept_from: float  # least probability of an accepted prediction

    def probabilities(self, column: pa.Array) -> np.ndarray:
        """By text and language; texts should begin with a space."""
        data, offsets = text_bytes(column)
        bucket, start = subwords(data)
        text = np.searchsorted(offsets, start, side="right") - 1
        n = np.maximum(1, np.bincount(text, minlength=len(offsets))[:len(column)])
        sums = np.stack([np.bincount(text, s[bucket], len(offsets))[:len(column)] for s in self.scores], 1)
        return softmax(self.scale * (sums / n[:, None] + self.bias))


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


def fit(texts: list[str], languages: list[str], size: int = 16, epochs: int = 6, rate: float = 0.5,
        precision: float = 0.99) -> LanguageModel:
    """Fit to labelled texts. A fifth of them is held back to calibrate: it sets
    the scale of the scores, and the probability from which predictions are
    accepted, so that at least ``precision`` of those are right."""
    names = sorted(set(languages))
    rng = np.random.default_rng(0)
    bags = [np.unique(subwords(np.frombuffer(f" {t}".encode(), np.uint8))[0], return_counts=True) for t in texts]
    bags = [(bucket, count / max(1, count.sum())) for bucket, count in bags]
    truth = np.array([names.index(x) for x in languages], np.int64)
    order = rng.permutation(len(texts))
    held, used = order[:len(order) // 5], order[len(order) // 5:]
    vectors = rng.uniform(-1, 1, (1 << BUCKET_BITS, size)) / size
    weights, bias = np.zeros((size, len(names))), np.zeros(len(names))
    steps, step = epochs * len(used), 0
    for _ in range(epochs):
        for i in rng.permutation(used):
            bucket, share = bags[i]
            mean = share @ vectors[bucket]
            error = softmax(mean @ weights + bias)
            error[truth[i]] -= 1
            now = rate * (1 - step / steps)
            # a subword's share of a text is small, so its vector takes larger steps
            vectors[bucket] -= np.minimum(20 * now * share, 1)[:, None] * (weights @ error)
            weights -= now * np.outer(mean, error)
            bias -= 0.1 * now * error
            step += 1
    scores = vectors @ weights
    model = LanguageModel(names, np.ascontiguousarray(scores.T), bias, 1.0, 0.0)
    if len(held) >= 20:
        raw = np.stack([bags[i][1] @ scores[bags[i][0]] for i in held]) + bias
        scales = 2.0 ** np.arange(-3, 5.1, 0.25)
        loss = [-np.log(softmax(s * raw)[np.arange(len(held)), truth[held]] + 1e-9).mean() for s in scales]
        model.scale = float(scales[np.argmin(loss)])
        best = softmax(model.scale * raw)
        top, right = best.max(1), best.argmax(1) == truth[held]
        down = np.argsort(-top, kind="stable")
        good = np.flatnonzero(np.cumsum(right[down]) >= precision * np.arange(1, len(down) + 1))
        model.accept_from = float(top[down[good[-1]]]) if len(good) and good[-1] < len(down) - 1 else 0.0
    return model


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", sample: int = 4000,
          longest: int = 20_000) -> LanguageModel | None:
    """Fit to at most ``sample`` labelled texts of at most ``longest`` bytes;
    None if there are none. Texts without letters are left out."""
    rows = labelled.where(F.col(lang).isNotNull() & (F.octet_length(text) <= longest) & F.col(text).rlike(r"\p{L}"))
    rows = bounded_sample(rows, key, sample).select(F.lower(text).alias("text"), F.col(lang).alias("lang")).collect()
    rows.sort()
    return fit([r.text for r in rows], [r.lang for r in rows]) if rows else None


def identify(texts: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Put ``lang_pred``, ``score`` (its probability) and ``accepted`` in place
    of the text. A text that is null or has no letter is ``und`` with score 0;
    so is every text if there is no model. ``accepted`` is false for these and
    for predictions below the model's calibrated limit. Columns of these names are
    replaced, and repeated rows stay."""
    new = ("lang_pred", "score", "accepted")
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in texts.schema if f.name not in (text, *new))
    known = texts.sparkSession.sparkContext.broadcast(model)
    # texts without letters need no scores, and a space before a text marks its first word
    texts = texts.withColumn(text, F.when(F.col(text).rlike(r"\p{L}"), F.concat(F.lit(" "), F.lower(text))))

    def run(batches):
        model = known.value
        for batch in slices(batches, text, 2 << 20):
            column = batch.column(text)
            found = column.is_valid().to_numpy(zero_copy_only=False) & (model is not None)
            lang, score = np.full(len(column), UNKNOWN, object), np.zeros(len(column))
            if found.any():
                chances = model.probabilities(column)
                lang[found] = np.array(model.languages, object)[chances.argmax(1)[found]]
                score[found] = chances.max(1)[found]
            batch = swap_column(batch, text, "lang_pred", pa.array(lang, pa.string()))
            batch = swap_column(batch, text, "score", pa.array(score))
            accepted = found & (score >= (model.accept_from if model else 0))
            yield swap_column(batch, text, "accepted", pa.array(accepted))

    return texts.mapInArrow(run, f"{fields}lang_pred string, score double, accepted boolean")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document with a model that has seen three
    quarters of them. ``held_out`` marks the others, which measure accuracy."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    documents = documents.select("doc_id", held_out.alias("held_out"), "text", "lang")
    model = train(documents.where(~F.col("held_out")))
    return identify(documents.drop("lang"), model)
