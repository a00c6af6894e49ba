"""Top-N per group and its printable report."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from eventide.functions.rendering import utc_text


def top_n(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of every group in ``order``, numbered from 1.

    A rank filter over ``row_number`` lets Spark insert a partial
    group limit before the shuffle, so each task sends at most ``n`` rows
    per group however many rows the group has.  Groups with fewer rows
    return what they have.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= F.lit(n)))


def top_n_report(ranked: DataFrame, group_end: str, label: str, rank_col: str,
                 line: Column) -> DataFrame:
    """One text block per group: a header with the group end minus 1 ms,
    then one line per rank in rank order.  Groups hold at most N rows, so
    the collected list is bounded."""
    entries = F.sort_array(F.collect_list(F.struct(F.col(rank_col).alias("r"),
                                                   line.alias("text"))))
    header = F.concat(F.lit(label),
                      utc_text(F.col(group_end) - F.expr("INTERVAL 1 MILLISECOND"),
                               "yyyy-MM-dd HH:mm:ss.SSS"))
    return (ranked.groupBy(group_end)
            .agg(entries.alias("_e"))
            .select(group_end,
                    F.array_join(F.concat(F.array(header),
                                          F.transform("_e", lambda e: e["text"])),
                                 "\n").alias("report")))
