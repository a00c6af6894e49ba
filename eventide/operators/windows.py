"""Event-time windows: tumbling, sliding, all-keys and per-key sessions.

Windows are ``[start, end)`` aligned to the epoch and emit nothing when
empty.  Aggregates are given as ``{name: (kind, expression)}`` with kind in
count, sum, min, max, count_distinct, approx_distinct, max_by, min_by, so a
sliding window can be pre-aggregated once per slide before it is expanded.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from eventide.operators import scan

_SECONDS = {"millisecond": 0.001, "milliseconds": 0.001, "second": 1, "seconds": 1,
            "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600,
            "day": 86400, "days": 86400}


def duration_micros(text: str) -> int:
    """``'5 minutes'`` -> microseconds."""
    amount, unit = text.split()
    return int(round(float(amount) * _SECONDS[unit.lower()] * 1_000_000))


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _agg(kind: str, expr):
    if kind == "count":
        return F.count(F.lit(1)) if expr is None else F.count(_c(expr))
    if kind == "count_distinct":
        return F.count_distinct(_c(expr))
    if kind == "approx_distinct":
        return F.approx_count_distinct(_c(expr[0]), rsd=expr[1])
    if kind in ("max_by", "min_by"):
        fn = F.max_by if kind == "max_by" else F.min_by
        return fn(_c(expr[0]), _c(expr[1]))
    return {"sum": F.sum, "min": F.min, "max": F.max}[kind](_c(expr))


def _aggs(specs: dict):
    return [_agg(kind, expr).alias(name) for name, (kind, expr) in specs.items()]


def window_bounds(ts, size: str) -> Column:
    """The tumbling window of ``ts`` as ``struct<start, end>``."""
    return F.window(_c(ts), size)


def tumbling_agg(df: DataFrame, keys: Sequence[str], ts: str, size: str,
                 specs: dict) -> DataFrame:
    """Per key and tumbling window: ``keys, window_start, window_end, <aggs>``."""
    w = F.window(F.col(ts), size)
    return (df.groupBy(*keys, w.alias("w")).agg(*_aggs(specs))
            .select(*keys, F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), *specs.keys()))


def window_all(df: DataFrame, ts: str, size: str, specs: dict) -> DataFrame:
    """A time window with no key: one row per window over all rows."""
    return tumbling_agg(df, [], ts, size, specs)


_MERGE = {"count": "sum", "sum": "sum", "min": "min", "max": "max"}


def sliding_agg(df: DataFrame, keys: Sequence[str], ts: str, size: str, slide: str,
                specs: dict) -> DataFrame:
    """Per key and sliding window of ``size`` every ``slide``.

    When the size is a whole number of slides and the aggregates merge
    (count, sum, min, max), rows are first reduced to one row per key and
    slide, and only those partial rows are copied into the ``size / slide``
    windows that contain them: the raw rows are touched once, not once per
    window.
    """
    size_us, slide_us = duration_micros(size), duration_micros(slide)
    mergeable = all(kind in _MERGE for kind, _ in specs.values())
    if size_us % slide_us != 0 or not mergeable:
        w = F.window(F.col(ts), size, slide)
        return (df.groupBy(*keys, w.alias("w")).agg(*_aggs(specs))
                .select(*keys, F.col("w.start").alias("window_start"),
                        F.col("w.end").alias("window_end"), *specs.keys()))
    per_slot = (df.groupBy(*keys, F.window(F.col(ts), slide).start.alias("slot"))
                .agg(*_aggs(specs)))
    copies = size_us // slide_us
    expanded = (per_slot
                .withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
                .select(*keys, *specs.keys(),
                        F.timestamp_micros(F.unix_micros("slot") - F.col("_i").cast("bigint") * F.lit(slide_us))
                        .alias("window_start")))
    merged = expanded.groupBy(*keys, "window_start").agg(*[
        getattr(F, _MERGE[kind])(F.col(name)).alias(name)
        for name, (kind, _) in specs.items()])
    return merged.select(
        *keys, "window_start",
        F.timestamp_micros(F.unix_micros("window_start") + F.lit(size_us)).alias("window_end"),
        *specs.keys())


def gap_sessions(df: DataFrame, keys: Sequence[str], ts: str, gap: str, specs: dict,
                 order: Sequence | None = None, target_rows: int = 1_000_000,
                 bucket: Column | None = None) -> DataFrame:
    """Per-key sessions: maximal runs whose consecutive times are at most
    ``gap`` apart (exactly ``gap`` still joins).

    One row per session: ``keys, session_start, session_end`` (last time
    plus the gap) and the aggregates.  The run boundaries come from two
    segmented scans, so a key with most of the rows is still spread over
    many tasks; the final grouping aggregates partially before shuffling.
    """
    gap_us = duration_micros(gap)
    order = list(order) if order else [F.col(ts)]
    if bucket is None:
        bucket = scan.auto_time_bucket(df, keys, ts, target_rows)
    prev = scan.running(df, keys, order, bucket,
                        {"_prev_ts": ("max", F.col(ts))}, exclusive=True)
    flagged = prev.withColumn(
        "_new", F.col("_prev_ts").isNull()
        | (F.unix_micros(ts) - F.unix_micros("_prev_ts") > F.lit(gap_us)))
    started = scan.running(flagged, keys, order, bucket,
                           {"session_start": ("max", F.when(F.col("_new"), F.col(ts)))})
    out = started.groupBy(*keys, "session_start").agg(
        F.max(ts).alias("_last"), *_aggs(specs))
    return out.select(
        *keys, "session_start",
        F.timestamp_micros(F.unix_micros("_last") + F.lit(gap_us)).alias("session_end"),
        *specs.keys())
