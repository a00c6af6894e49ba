"""Word-count jobs over free text lines (``text_lines``: ``seq, value``).

Tokens of a line: an empty line gives one empty token, a line of spaces
only gives none, any other line loses its trailing spaces and is split at
every single ' ' (so empty tokens can occur).  Words are exact strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.functions.text import space_tokens
from eventide.operators import routing, scan
from eventide.sources.tables import read_table

# Copies emitted per value by the replicate job: 'white' once, 'gray'
# twice, every other value never.
REPLICATE_COPIES = {"white": 1, "gray": 2}

# SQL over the same tables that states what the queries below return; the
# tests compare each query with it.
TOKENS_SQL = """
WITH toks AS (
  SELECT seq, CASE WHEN value = '' THEN ['']
                   WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(value, ' '), ' ') END AS t
  FROM text_lines
)
SELECT seq, CAST(unnest(generate_series(0, len(t) - 1)) AS INTEGER) AS position,
       unnest(t) AS word
FROM toks
"""

WORD_COUNT_SQL = f"""
WITH tokens AS ({TOKENS_SQL})
SELECT word, count(*) AS n FROM tokens GROUP BY word
"""

WORD_COUNT_TRACE_SQL = f"""
WITH tokens AS ({TOKENS_SQL})
SELECT seq, position, word,
       count(*) OVER (PARTITION BY word ORDER BY seq, position ROWS UNBOUNDED PRECEDING) AS n
FROM tokens
"""


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines", ["seq", "value"])


def tokens_of(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """One row per token: ``seq, position (0-based), word``."""
    return lines.select("seq", F.posexplode(space_tokens(value_col)).alias("position", "word"))


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Every token of every line with its position."""
    return tokens_of(_lines(spark, folder))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Total occurrences of every word; counted partially per task first, so
    a very common word costs one row per task in the shuffle."""
    return tokenize(spark, folder).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_trace(spark: SparkSession, folder: str, target_rows: int = 1_000_000) -> DataFrame:
    """After every token (in ``seq, position`` order), that word's count so far.

    A running count per word; common words are cut into ranges of ``seq``
    by the segmented scan, so the most frequent word is not counted in one
    task.
    """
    toks = tokenize(spark, folder)
    bucket = scan.auto_number_bucket(toks, ["word"], "seq", target_rows)
    out = scan.running(toks, ["word"], [F.col("seq"), F.col("position")], bucket,
                       {"n": ("count", F.lit(1))})
    return out.select("seq", "position", "word", F.col("n").cast("bigint"))


def replicate(spark: SparkSession, folder: str) -> DataFrame:
    """Every token copied by the fixed table: 'white' once, 'gray' twice,
    anything else never.  Rows: ``seq, position, word``."""
    return routing.replicate(tokenize(spark, folder), "word", REPLICATE_COPIES)
