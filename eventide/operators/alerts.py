"""Per-key alerts over ordered readings: a value that rose and held, a
jump between consecutive readings, and a follow-up after each reading."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from eventide.operators import running as run_ops, scan
from eventide.operators.windows import duration_micros


def jump_alert(df: DataFrame, keys: Sequence[str], ts: str, seq: str, value: str,
               limit: float, bucket: Column | None = None,
               target_rows: int = 1_000_000) -> DataFrame:
    """Rows whose value differs from the key's previous row (in ``ts, seq``
    order, null values skipped) by strictly more than ``limit``.  Adds
    ``previous_<value>``; a key's first row never alerts."""
    rows = df.where(F.col(value).isNotNull())
    prev = run_ops.previous_value(rows, keys, ts, seq, value, f"previous_{value}",
                                  bucket=bucket, target_rows=target_rows)
    return prev.where(F.abs(F.col(value) - F.col(f"previous_{value}")) > F.lit(limit))


def rising_alert(df: DataFrame, keys: Sequence[str], ts: str, seq: str, value: str,
                 hold: str = "1 second", bucket: Column | None = None,
                 target_rows: int = 1_000_000) -> DataFrame:
    """Alert when a value rose and did not fall for ``hold``.

    Per key, in ``(ts, seq)`` order over non-null values: a rise over the
    previous value records a deadline ``ts + hold`` unless one is recorded,
    a fall clears it, an equal value does nothing.  A deadline fires before
    rows at or after it and at the end of input, and stays recorded after
    firing.  So between two falls (a run) only the first rise can arm, and
    it fires unless the next fall comes before its deadline.

    Returns ``keys, alert_ts, armed_seq``.  Runs are numbered by a running
    count of falls; each run is reduced to its first rise and its start, and
    a run's alert is decided by the start of the next run, found by an
    equi-join on ``(key, run + 1)`` rather than a sort of the whole key.
    """
    hold_us = duration_micros(hold)
    rows = df.where(F.col(value).isNotNull())
    if bucket is None:
        bucket = scan.auto_time_bucket(rows, keys, ts, target_rows)
    prev = run_ops.previous_value(rows, keys, ts, seq, value, "_prev",
                                  bucket=bucket, target_rows=target_rows)
    flagged = (prev.withColumn("_rise", F.col("_prev").isNotNull() & (F.col(value) > F.col("_prev")))
               .withColumn("_fall", F.coalesce(F.col(value) < F.col("_prev"), F.lit(False))))
    runs = run_ops.running_aggregates(
        flagged, keys, ts, {"_run": ("count", F.when(F.col("_fall"), F.lit(1)))},
        order=[F.col(ts), F.col(seq)], bucket=bucket, target_rows=target_rows)
    point = F.struct(F.col(ts).alias("ts"), F.col(seq).alias("seq"))
    per_run = runs.groupBy(*keys, "_run").agg(
        F.min(F.when(F.col("_rise"), point)).alias("_arm"),
        F.min(F.col(ts)).alias("_start"))
    following = per_run.select(*keys, (F.col("_run") - 1).alias("_run"),
                               F.col("_start").alias("_next_start"))
    deadline = F.timestamp_micros(F.unix_micros("_arm.ts") + F.lit(hold_us))
    return (per_run.where(F.col("_arm").isNotNull())
            .join(following, on=[*keys, "_run"], how="left")
            .where(F.col("_next_start").isNull() | (F.col("_next_start") >= deadline))
            .select(*keys, deadline.alias("alert_ts"), F.col("_arm.seq").alias("armed_seq")))


def delayed_followup(df: DataFrame, keys: Sequence[str], ts: str, seq: str,
                     delay: str = "15 seconds") -> DataFrame:
    """Acknowledge every row at once (``kind = 'ack'``) and emit one
    follow-up per key and due instant ``ts + delay`` (``kind = 'timer'``,
    ``seq`` null).  Times are event times."""
    delay_us = duration_micros(delay)
    acks = df.select(F.lit("ack").alias("kind"), F.col(seq).alias("seq"), *keys, ts)
    timers = (df.select(*keys, F.timestamp_micros(F.unix_micros(ts) + F.lit(delay_us)).alias(ts))
              .distinct()
              .select(F.lit("timer").alias("kind"), F.lit(None).cast("bigint").alias("seq"),
                      *keys, ts))
    return acks.unionByName(timers)
