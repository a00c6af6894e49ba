"""Text quality by weak supervision, in DataFrame functions only.

Simple rules on a text's measures vote good, bad, or abstain. How far each rule
can be trusted is not fixed: expectation-maximisation over all documents finds
how often it votes good on good texts and bad on bad ones. A document is kept if
it is probably good given all votes, so one doubtful rule cannot reject it.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import job_folder

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]"
SIGN = r"[!-/:-@\[-`{-~]"  # ASCII punctuation and symbols
WINDOW = 5  # words

# The measures of a text, all of them counts.
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_shouts", "n_stops",
            "n_signs", "n_lines"]


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """How many of an array's words lie in a window of five words that occurs
    twice or more. Windows are compared by a 64-bit hash; only texts where one
    recurs are sorted, which brings equal windows side by side."""
    def windows(codes):
        whole = F.slice(codes, F.lit(1), F.size(codes) - (WINDOW - 1))
        return F.transform(whole, lambda code, i: F.xxhash64(code, *[F.get(codes, i + k) for k in range(1, WINDOW)]))

    def repeated(ordered):
        same = lambda x, other: F.coalesce(x["code"] == F.get(ordered, other)["code"], F.lit(False))
        found = F.filter(ordered, lambda x, i: same(x, i + 1) | F.when(i > 0, same(x, i - 1)).otherwise(False))
        return F.array_sort(F.transform(found, lambda x: x["at"]))

    def covered(places):
        # each window covers five words, less those that the next one covers too
        steps = F.transform(places, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - at, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def count(found):
        placed = F.array_sort(F.transform(found, lambda code, i: F.struct(code.alias("code"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(_bound(_bound(placed, repeated), covered))

    codes = F.transform(words, lambda word: F.xxhash64(word))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(_bound(_bound(codes, windows), count)).cast("long")


def measures(text: str) -> Column:
    """A struct of ``MEASURES`` for a text column; a null text counts as empty."""
    whole = F.coalesce(F.col(text), F.lit(""))
    occurrences = lambda pattern: F.regexp_count(whole, F.lit(pattern)).cast("long")

    def of_lines(lines):
        return F.struct(F.size(lines).cast("long").alias("n_lines"),
                        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"))

    def of_words(words):
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).alias("n_repeat_words"))

    by_line = _bound(F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD)), of_lines)
    by_word = _bound(F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)), of_words)
    single = F.struct(
        occurrences(r"[#*$%&|<>]").alias("n_symbols"), occurrences(r"\p{Lu}").alias("n_upper"),
        occurrences(r"!").alias("n_shouts"), occurrences(SIGN).alias("n_signs"),
        occurrences(rf"(?:^|{SPACE}){SIGN}+(?={SPACE}|$)").alias("n_bare_signs"), occurrences(rf"[.?!](?={SPACE}|$)").alias("n_stops"))
    return F.struct(by_line.alias("lines"), by_word.alias("words"), single.alias("single"))


def rules() -> dict[str, Column]:
    """By rule, 1 for good, 0 for bad, and null to abstain. A rule says good
    below its first share and bad above its second."""
    words, characters = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))

    def low(share: Column, good: float, bad: float) -> Column:
        return F.when(share > bad, 0).when(share < good, 1)

    length = F.col("word_chars") / words
    return {
        "few_symbols": low(F.col("n_symbols") / words, 0.05, 0.2),
        "few_repeats": low(F.col("n_repeat_words") / words, 0.05, 0.2),
        "few_repeated_lines": F.when(F.col("n_lines") > 1, low(F.col("n_dup_lines") / F.col("n_lines"), 0.1, 0.3)),
        "few_capitals": low(F.col("n_upper") / characters, 0.2, 0.4),
        "few_shouts": low(F.col("n_shouts") / words, 0.05, 0.2),
        "few_signs": low(F.col("n_signs") / characters, 0.07, 0.12),
        "usual_words": F.when((length < 2) | (length > 15), 0).when((length > 3) & (length < 10), 1),
        "has_sentences": F.when(F.col("n_words") >= 40, low(words / (F.col("n_stops") + 1), 40, 120)),
        "long_enough": F.when(F.col("n_words") < 10, 0).when(F.col("n_words") >= 20, 1),
    }


def votes() -> Column:
    """The votes of all rules as an array of 1, 0 and null."""
    return F.array(*rules().values())


@dataclass
class QualityModel:
    """How common good texts are, and by rule the chances of a good vote on a
    good text and of a bad vote on a bad one, if the rule votes."""
    good: float
    on_good: list[float]
    on_bad: list[float]

    def probability(self, votes: Column) -> Column:
        """The chance that a text is good, given its votes. The parameters are
        array constants, so Spark compiles one program for all models."""
        up = F.array(*[F.lit(math.log(g / (1 - b))) for g, b in zip(self.on_good, self.on_bad)])
        down = F.array(*[F.lit(math.log((1 - g) / b)) for g, b in zip(self.on_good, self.on_bad)])
        weights = F.zip_with(F.arrays_zip(up.alias("up"), down.alias("down")), votes,
                             lambda w, vote: F.when(vote == 1, w["up"]).when(vote == 0, w["down"]).otherwise(0.0))
        start = F.get(F.array(F.lit(math.log(self.good / (1 - self.good)))), F.size(votes) * 0)
        return 1 / (1 + F.exp(-F.aggregate(weights, start, lambda total, weight: total + weight)))


def fit(measured: DataFrame, folder: str, most: int = 40, change: float = 1e-3) -> QualityModel:
    """Expectation-maximisation over the votes on all texts. They are counted by
    pattern first, so a step reads a few thousand rows at most, whatever the
    number of texts. It ends when no parameter moves by ``change``."""
    counted = measured.groupBy(votes().alias("votes")).agg(F.count("*").alias("texts"))
    counted.coalesce(1).write.parquet(folder)
    patterns = measured.sparkSession.read.schema("votes array<int>, texts long").parquet(folder)
    # at first, a bad vote is rare on good texts, and each rule sees a few kinds of bad ones only
    n = len(rules())
    model = QualityModel(0.9, [0.999] * n, [0.3] * n)
    for _ in range(most):
        chance = model.probability(F.col("votes"))
        weighted = patterns.select((F.col("texts") * chance).alias("good"), (F.col("texts") * (1 - chance)).alias("bad"),
                                   F.posexplode("votes").alias("rule", "vote"))
        sums = {(r["rule"], r["vote"]): (r["good"], r["bad"]) for r in
                weighted.groupBy("rule", "vote").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).collect()}
        # a few imagined votes keep chances off 0 and 1, and rules stay better than a coin on good texts
        good, bad = (sum(v[side] for (rule, _), v in sums.items() if rule == 0) for side in (0, 1))
        share = lambda rule, side, vote, prior: (sums.get((rule, vote), (0, 0))[side] + 10 * prior) / (
            sum(sums.get((rule, v), (0, 0))[side] for v in (0, 1)) + 10)
        new = QualityModel((good + 9) / (good + bad + 10), [max(0.6, share(rule, 0, 1, 0.99)) for rule in range(n)],
                           [share(rule, 1, 0, 0.3) for rule in range(n)])
        moved = max(abs(x - y) for x, y in zip([new.good, *new.on_good, *new.on_bad], [model.good, *model.on_good, *model.on_bad]))
        model = new
        if moved < change:
            break
    return model


def measure(documents: DataFrame, text: str = "text") -> DataFrame:
    """Each row as a struct ``row``, beside the measures of its text."""
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), measures(text).alias("m"))
    return rows.select("row", "m.lines.*", "m.words.*", "m.single.*")


def judge(measured: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """Add ``quality`` (the chance that the text is good), ``base_failed`` (fewer
    than 10 words, or over a fifth of them repeated) and ``kept``."""
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.withColumns({"quality": model.probability(votes()), "base_failed": failed}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= least))


def good_documents(documents: DataFrame) -> DataFrame:
    """The rows whose text passes, with their columns as they are. Null and
    empty texts don't pass."""
    folder = job_folder(documents.sparkSession, "quality")
    # written first, as the rules use each measure many times
    measured = measure(documents)
    measured.write.parquet(f"{folder}/measures")
    measured = documents.sparkSession.read.schema(measured.schema).parquet(f"{folder}/measures")
    return judge(measured, fit(measured, f"{folder}/votes")).where("kept").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures, quality and verdict of every document."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    path = job_folder(spark, "quality")
    # texts are measured once; the table of measures is small
    measured = measure(documents).select(F.col("row.doc_id").alias("doc_id"), *MEASURES)
    measured.write.parquet(f"{path}/measures")
    measured = spark.read.schema(measured.schema).parquet(f"{path}/measures")
    return judge(measured, fit(measured, f"{path}/votes")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
