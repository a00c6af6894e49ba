"""Event-sequence detection: a run of adjacent rows that each match a step
predicate, all within a time span."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from eventide.operators import scan
from eventide.operators.windows import duration_micros


def match_sequence(df: DataFrame, keys: Sequence[str], ts: str, seq: str,
                   steps: Sequence[Column], within: str, fields: Sequence[str],
                   target_rows: int = 1_000_000) -> DataFrame:
    """Matches of ``len(steps)`` adjacent rows of one key, in ``(ts, seq)``
    order over all of the key's rows, where row ``i`` satisfies
    ``steps[i]`` and ``last.ts - first.ts < within``.  Matches may overlap.

    Returns ``keys``, then for every step ``i`` (1-based) the columns
    ``<field>_<i>`` for each name in ``fields`` plus ``ts_<i>`` and
    ``seq_<i>``.

    Rows are cut into time buckets at least ``within`` wide.  A match that
    starts in bucket ``b`` ends before ``(b + 1) * width + within``, so each
    row is also copied into the previous bucket when it lies within
    ``within`` of its own bucket's start.  Adjacency inside the extended
    bucket equals adjacency over the whole key; a match is kept in the
    bucket that owns its first row, so none is reported twice.
    """
    keys = list(keys)
    n = len(steps)
    span = duration_micros(within)
    width = max(span, scan.choose_bucket_width(df, keys, F.unix_micros(ts), target_rows))
    micros = F.unix_micros(F.col(ts))
    own = ((micros - F.pmod(micros, F.lit(width))) / F.lit(width)).cast("bigint")
    step_cols = [F.coalesce(s, F.lit(False)).alias(f"_step{i}") for i, s in enumerate(steps)]
    rows = df.select(*keys, ts, seq, *[f for f in fields if f not in (ts, seq, *keys)],
                     *step_cols, own.alias("_own"))
    in_halo = F.unix_micros(ts) - F.col("_own") * F.lit(width) < F.lit(span)
    copies = rows.withColumn(
        "_b", F.explode(F.when(in_halo, F.array(F.col("_own"), F.col("_own") - 1))
                        .otherwise(F.array(F.col("_own")))))
    w = Window.partitionBy(*keys, "_b").orderBy(F.col(ts), F.col(seq))
    ahead = {}
    for i in range(1, n):
        for name in [*fields, ts, seq, f"_step{i}"]:
            ahead[f"_{name}_{i}"] = F.lead(F.col(name), i).over(w)
    looked = copies.withColumns(ahead)
    ok = (F.col("_b") == F.col("_own")) & F.col("_step0")
    for i in range(1, n):
        ok = ok & F.coalesce(F.col(f"__step{i}_{i}"), F.lit(False))
    last_ts = F.col(f"_{ts}_{n - 1}") if n > 1 else F.col(ts)
    ok = ok & (F.unix_micros(last_ts) - F.unix_micros(ts) < F.lit(span))
    out = [*keys]
    for i in range(n):
        for name in [*fields, ts, seq]:
            src = F.col(name) if i == 0 else F.col(f"_{name}_{i}")
            out.append(src.alias(f"{name}_{i + 1}"))
    return looked.where(ok).select(*out)
