"""Late data against an ascending watermark.

Rows are assessed in arrival order (``seq``) over all keys.  The watermark
before a row is the largest event time of all earlier rows minus the
allowed disorder ``delay`` minus 1 ms (none before the first row), so it
advances after every row instead of on a wall-clock period and results are
replayable.  The running maximum over all rows is a distributed prefix scan
(:func:`eventide.operators.scan.running` with no keys): rows are cut into
ranges of ``seq``, each range is scanned locally and receives the maximum
of the ranges before it.

Tests applied to a row with watermark ``wm`` and window ``[start, end)``:

* late row: ``ts < wm``
* diverted or dropped from its window: ``end - 1 ms <= wm``
* absorbed by allowed lateness ``L``: ``end - 1 ms <= wm < end - 1 ms + L``
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from eventide.operators import scan
from eventide.operators.windows import duration_micros

MS = 1000


def with_watermark_trace(rows: DataFrame, ts: str = "ts", seq: str = "seq",
                         delay: str = "0 seconds", bucket: Column | None = None,
                         target_rows: int = 1_000_000) -> DataFrame:
    """Adds ``watermark`` (the watermark in force when the row arrived) and
    ``lateness_ms`` (how far the row's time is behind it, else 0)."""
    delay_us = duration_micros(delay)
    if bucket is None:
        bucket = scan.auto_number_bucket(rows, [], seq, target_rows)
    scanned = scan.running(rows, [], [F.col(seq)], bucket,
                           {"_prior_max": ("max", F.unix_micros(ts))}, exclusive=True)
    wm_us = F.col("_prior_max") - F.lit(delay_us + MS)
    behind = F.unix_micros(ts) < wm_us
    return (scanned
            .withColumn("watermark", F.timestamp_micros(wm_us))
            .withColumn("lateness_ms",
                        F.when(behind, ((wm_us - F.unix_micros(ts)) / F.lit(MS)).cast("bigint"))
                        .otherwise(F.lit(0).cast("bigint")))
            .drop("_prior_max"))


def label_late(traced: DataFrame, ts: str = "ts") -> DataFrame:
    """Adds ``late``: the row's time is strictly before its watermark."""
    return traced.withColumn(
        "late", F.coalesce(F.col(ts) < F.col("watermark"), F.lit(False)))


def with_window_status(traced: DataFrame, size: str, lateness: str = "0 seconds",
                       ts: str = "ts") -> DataFrame:
    """Adds the tumbling window (``window_start, window_end``) and
    ``status``: 'on_time' while ``end - 1 ms > wm``, 'absorbed' while
    ``wm < end - 1 ms + lateness``, else 'dropped'."""
    late_us = duration_micros(lateness)
    w = F.window(F.col(ts), size)
    out = traced.withColumn("window_start", w.start).withColumn("window_end", w.end)
    last_us = F.unix_micros("window_end") - F.lit(MS)
    wm = F.unix_micros("watermark")
    status = (F.when(F.col("watermark").isNull() | (last_us > wm), F.lit("on_time"))
              .when(wm < last_us + F.lit(late_us), F.lit("absorbed"))
              .otherwise(F.lit("dropped")))
    return out.withColumn("status", status)


def closed_window_rows(traced: DataFrame, size: str, ts: str = "ts") -> DataFrame:
    """Rows whose window had already closed when they arrived (the side
    output of a window without allowed lateness)."""
    return with_window_status(traced, size, "0 seconds", ts).where(F.col("status") != "on_time")


def window_counts_dropping_late(traced: DataFrame, key: str, size: str,
                                ts: str = "ts") -> DataFrame:
    """Per key and tumbling window, the rows that arrived before the window
    closed; later rows are dropped (the default late-data policy)."""
    kept = with_window_status(traced, size, "0 seconds", ts).where(F.col("status") == "on_time")
    return kept.groupBy(key, "window_start", "window_end").agg(F.count(F.lit(1)).alias("rows"))


def allowed_lateness_emissions(traced: DataFrame, key: str, size: str, lateness: str,
                               ts: str = "ts", seq: str = "seq",
                               target_rows: int = 1_000_000) -> DataFrame:
    """Window counts that stay open ``lateness`` after closing.

    Per key and window: the count of on-time rows when the window closes
    (not an update), then one updated count per absorbed late row.  With no
    on-time rows the first absorbed row emits 1, not an update.  Rows after
    the lateness are dropped.  One row per emission: ``key, window_start,
    window_end, rows, is_update``.

    The watermark never decreases, so every on-time row of a window arrives
    before its absorbed rows; an absorbed row's count is the running count
    of kept rows in arrival order, computed with the segmented scan.
    """
    kept = (with_window_status(traced, size, lateness, ts)
            .where(F.col("status") != "dropped"))
    on_time = (kept.where(F.col("status") == "on_time")
               .groupBy(key, "window_start", "window_end")
               .agg(F.count(F.lit(1)).alias("rows"))
               .withColumn("is_update", F.lit(False)))
    bucket = scan.auto_number_bucket(kept, [key, "window_start"], seq, target_rows)
    counted = scan.running(kept, [key, "window_start"], [F.col(seq)], bucket,
                           {"rows": ("count", F.lit(1))})
    updates = (counted.where(F.col("status") == "absorbed")
               .select(key, "window_start", "window_end", F.col("rows").cast("bigint"),
                       (F.col("rows") > 1).alias("is_update")))
    return on_time.unionByName(updates)
