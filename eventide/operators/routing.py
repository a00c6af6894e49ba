"""Routing rows to named outputs, copying rows by a table, and merging
inputs of one shape."""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column, DataFrame, functions as F


def route(df: DataFrame, routes: Mapping[str, Column | None], route_col: str = "route") -> DataFrame:
    """One output row per (route, row) for every route whose predicate holds;
    a ``None`` predicate takes every row.  Predicates are independent and a
    null result matches nothing.  Each route can then be written to its own
    folder in one pass (``partitionBy(route_col)``)."""
    tags = [F.lit(name) if pred is None else F.when(F.coalesce(pred, F.lit(False)), F.lit(name))
            for name, pred in routes.items()]
    return (df.withColumn(route_col, F.explode(F.filter(F.array(*tags), lambda t: t.isNotNull())))
            .select(route_col, *df.columns))


def replicate(df: DataFrame, value_col: str, copies: Mapping[str, int],
              default: int = 0) -> DataFrame:
    """Emit each row as many times as ``copies`` gives for its value
    (``default`` for values not listed; zero drops the row)."""
    count = F.lit(default)
    for value, times in copies.items():
        count = F.when(F.col(value_col) == F.lit(value), F.lit(times)).otherwise(count)
    return (df.withColumn("_n", count)
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(True), F.col("_n"))))
            .drop("_n", "_copy"))


def union_streams(*inputs: DataFrame) -> DataFrame:
    """All rows of inputs of one shape, duplicates kept; works for batch and
    streaming inputs alike."""
    out = inputs[0]
    for other in inputs[1:]:
        out = out.unionByName(other)
    return out
