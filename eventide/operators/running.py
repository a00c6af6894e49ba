"""Per-row running state per key: extremes, sums, the maximum row so far,
the previous value, row numbers and count windows.

Rows of a key are taken in ``order`` (normally ``ts, seq``).  Every
function works through :func:`eventide.operators.scan.running`, so a key
with most of the rows is cut into time buckets instead of being sorted in
one task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from eventide.operators import scan


def _bucket(df: DataFrame, keys, ts: str, bucket, target_rows: int) -> Column:
    return bucket if bucket is not None else scan.auto_time_bucket(df, keys, ts, target_rows)


def running_aggregates(df: DataFrame, keys: Sequence[str], ts: str, specs: dict,
                       order: Sequence | None = None, exclusive: bool = False,
                       bucket: Column | None = None,
                       target_rows: int = 1_000_000) -> DataFrame:
    """Running ``{name: (kind, expr)}`` per key in ``order`` (default ``ts``)."""
    order = list(order) if order else [F.col(ts)]
    return scan.running(df, keys, order, _bucket(df, keys, ts, bucket, target_rows),
                        specs, exclusive=exclusive)


def running_max_by(df: DataFrame, keys: Sequence[str], ts: str, seq: str, value: str,
                   bucket: Column | None = None, target_rows: int = 1_000_000) -> DataFrame:
    """Adds ``max_seq, max_ts, max_<value>``: the row with the highest value
    among the key's rows so far in ``(ts, seq)`` order; the earliest wins ties.

    The maximum of ``struct(value, -ts, -seq)`` is exactly that row.
    """
    best = F.struct(F.col(value).alias("v"), (-F.unix_micros(ts)).alias("nts"),
                    (-F.col(seq)).alias("nseq"))
    out = running_aggregates(df, keys, ts, {"_best": ("max", best)},
                             order=[F.col(ts), F.col(seq)], bucket=bucket,
                             target_rows=target_rows)
    return (out.withColumn("max_seq", -F.col("_best.nseq"))
            .withColumn("max_ts", F.timestamp_micros(-F.col("_best.nts")))
            .withColumn(f"max_{value}", F.col("_best.v"))
            .drop("_best"))


def previous_value(df: DataFrame, keys: Sequence[str], ts: str, seq: str, value: str,
                   out: str = "previous", bucket: Column | None = None,
                   target_rows: int = 1_000_000) -> DataFrame:
    """Adds the value of the key's previous row in ``(ts, seq)`` order
    (null for the first row)."""
    last = scan.last_before([F.unix_micros(ts), F.col(seq)], F.col(value))
    res = running_aggregates(df, keys, ts, {"_prev_row": ("max", last)},
                             order=[F.col(ts), F.col(seq)], exclusive=True,
                             bucket=bucket, target_rows=target_rows)
    return res.withColumn(out, F.col("_prev_row.v")).drop("_prev_row")


def row_numbers(df: DataFrame, keys: Sequence[str], ts: str, seq: str, out: str = "k",
                bucket: Column | None = None, target_rows: int = 1_000_000) -> DataFrame:
    """Adds 1, 2, ... per key in ``(ts, seq)`` order."""
    return running_aggregates(df, keys, ts, {out: ("count", F.lit(1))},
                              order=[F.col(ts), F.col(seq)], bucket=bucket,
                              target_rows=target_rows)


def count_window_tumbling(df: DataFrame, keys: Sequence[str], ts: str, seq: str, size: int,
                          specs: dict, bucket: Column | None = None,
                          target_rows: int = 1_000_000) -> DataFrame:
    """Every ``size`` consecutive rows of a key form a group; an unfinished
    last group is not emitted.  One row per full group: ``keys, group_index,
    first_seq, last_seq`` and the aggregates ``{name: (fn, expr)}``."""
    numbered = row_numbers(df, keys, ts, seq, "_k", bucket, target_rows)
    grouped = numbered.withColumn("group_index", F.floor((F.col("_k") - 1) / F.lit(size))
                                  .cast("bigint"))
    aggs = [fn(F.col(expr) if isinstance(expr, str) else expr).alias(name)
            for name, (fn, expr) in specs.items()]
    out = grouped.groupBy(*keys, "group_index").agg(
        F.count(F.lit(1)).alias("_n"), F.min_by(seq, "_k").alias("first_seq"),
        F.max_by(seq, "_k").alias("last_seq"), *aggs)
    return out.where(F.col("_n") == F.lit(size)).drop("_n")


def count_window_sliding(df: DataFrame, keys: Sequence[str], ts: str, seq: str, size: int,
                         slide: int, specs: dict, bucket: Column | None = None,
                         target_rows: int = 1_000_000) -> DataFrame:
    """At every row whose number ``k`` is a multiple of ``slide``, aggregate
    rows ``max(1, k - size + 1) .. k``.

    Each row is copied to the (at most ``ceil(size / slide)``) windows that
    end at or after it, then the copies are grouped: no per-key sort of the
    whole key.  A window exists only if its end row exists, i.e. when the
    largest number in it equals its end.
    """
    numbered = row_numbers(df, keys, ts, seq, "_k", bucket, target_rows)
    copies = -(-size // slide)
    first_end = F.ceil(F.col("_k") / F.lit(slide)).cast("bigint") * F.lit(slide)
    ends = numbered.withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))) \
        .withColumn("end_number", first_end + F.col("_i").cast("bigint") * F.lit(slide)) \
        .where(F.col("_k") > F.col("end_number") - F.lit(size))
    aggs = [fn(F.col(expr) if isinstance(expr, str) else expr).alias(name)
            for name, (fn, expr) in specs.items()]
    out = ends.groupBy(*keys, "end_number").agg(
        F.max("_k").alias("_top"), F.count(F.lit(1)).alias("readings"), *aggs)
    return out.where(F.col("_top") == F.col("end_number")).drop("_top")
