"""Segmented scans: running aggregates per key without one task per key.

A plain ``Window.partitionBy(key).orderBy(ts)`` puts every row of a key into
one task, so a key holding a third of the data runs on one core.  Here the
ordered rows of each key are cut into buckets by a monotone bucket column
(a range of time or of arrival sequence).  Each ``(key, bucket)`` computes
its running values locally; a small table with one row per non-empty
``(key, bucket)`` gives each bucket the carry-in of the buckets before it,
and the two are combined.  The result equals the unbucketed window for any
associative aggregate (count, sum, min, max; max over a struct gives "the
last row so far").

With no keys the same code is a distributed prefix scan over all rows,
which is how the global watermark and the site-wide smoke level are found.
"""

from __future__ import annotations

import math
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

BUCKET = "_bucket"
ONE_BUCKET = 1 << 62  # wider than any range of positions
WHOLE_KEYS = "whole keys"  # in place of a bucket: every key fits into one task
MOST_LARGE_KEYS = 5000  # so many keys at most get a bucket width of their own

_AGG = {"count": F.count, "sum": F.sum, "min": F.min, "max": F.max}
_MERGE = {"count": F.sum, "sum": F.sum, "min": F.min, "max": F.max}


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def choose_bucket_width(df: DataFrame, keys: Sequence[str], position: Column,
                        target_rows: int = 1_000_000, min_width: int = 1) -> int:
    """A bucket width, in units of the integer ``position``, that gives the
    densest of the keys with more than ``target_rows`` rows about that many per
    bucket.  If all keys are smaller, each one is a single bucket.

    Runs one aggregation (partial, then one row per key) and returns a
    single number to the driver.
    """
    per_key = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        (F.max(position) - F.min(position) + F.lit(1)).alias("span"))
    row = per_key.where(F.col("n") > target_rows).agg(F.max(F.col("n") / F.col("span")).alias("density")).first()
    density = row["density"] if row is not None else None
    if not density:
        return ONE_BUCKET
    return max(min_width, int(math.ceil(target_rows / density)))


def time_bucket(ts, width_micros: int) -> Column:
    """Bucket of a timestamp: ``floor(epoch_micros / width)``."""
    micros = F.unix_micros(_c(ts))
    return ((micros - F.pmod(micros, F.lit(width_micros))) / F.lit(width_micros)).cast("bigint")


def number_bucket(n, width: int) -> Column:
    """Bucket of an integer position: ``floor(n / width)``."""
    n = _c(n)
    return ((n - F.pmod(n, F.lit(width))) / F.lit(width)).cast("bigint")


def auto_bucket(df: DataFrame, keys: Sequence[str], position: Column,
                target_rows: int = 1_000_000) -> Column | str:
    """Buckets of about ``target_rows`` rows for each key that has more, by ranges
    of ``position``. Smaller keys stay whole; ``WHOLE_KEYS`` if all are.

    Each large key has a width of its own, rounded down to a power of two, and is
    recognised by its hash: a small key with the same hash is cut as well, which
    doesn't change any result. Beyond ``MOST_LARGE_KEYS`` large keys, all others
    share one width.
    """
    if not keys:
        return number_bucket(position, choose_bucket_width(df, keys, position, target_rows))
    per_key = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), (F.max(position) - F.min(position) + F.lit(1)).alias("span"))
    large = (per_key.where(F.col("n") > target_rows)
             .select(F.xxhash64(*keys).alias("hash"), (F.col("n") / F.col("span")).alias("density"))
             .orderBy(F.desc("density")).limit(MOST_LARGE_KEYS + 1).collect())
    if not large:
        return WHOLE_KEYS
    width = lambda row: 1 << int(math.log2(max(1.0, target_rows / row["density"])))
    by_width: dict[int, list[int]] = {}
    for row in large[:MOST_LARGE_KEYS]:
        by_width.setdefault(width(row), []).append(row["hash"])
    rest = number_bucket(position, width(large[-1])) if len(large) > MOST_LARGE_KEYS else F.lit(0).cast("bigint")
    cases = F
    for size, hashes in by_width.items():
        cases = cases.when(F.xxhash64(*keys).isin(hashes), number_bucket(position, size))
    return cases.otherwise(rest)


def auto_time_bucket(df: DataFrame, keys: Sequence[str], ts: str,
                     target_rows: int = 1_000_000) -> Column | str:
    return auto_bucket(df, keys, F.unix_micros(F.col(ts)), target_rows)


def auto_number_bucket(df: DataFrame, keys: Sequence[str], n: str,
                       target_rows: int = 1_000_000) -> Column | str:
    return auto_bucket(df, keys, F.col(n), target_rows)


def bucket_column(bucket: Column | str) -> Column:
    """The bucket as a column, also if keys are whole."""
    return F.lit(0).cast("bigint") if isinstance(bucket, str) else bucket


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind in ("count", "sum"):
        return (F.when(carry.isNull(), local).when(local.isNull(), carry)
                .otherwise(carry + local))
    if kind == "min":
        return F.least(carry, local)
    return F.greatest(carry, local)


def running(df: DataFrame, keys: Sequence[str], order: Sequence, bucket: Column | str,
            specs: dict, exclusive: bool = False) -> DataFrame:
    """Add running aggregates per key in ``order``.

    ``specs`` maps an output name to ``(kind, expression)`` with kind one of
    count, sum, min, max.  ``bucket`` must not decrease along ``order``
    within a key; with ``WHOLE_KEYS`` each key is one window.  With ``exclusive``
    the current row is left out (values of the rows strictly before it).

    Rows are shuffled once, by key and bucket. The carry-in is joined on the same
    two columns, so the rows stay where they are however large that table gets.
    """
    keys, order, hi = list(keys), [_c(o) for o in order], -1 if exclusive else 0
    if isinstance(bucket, str):
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, hi)
        return df.withColumns({name: _AGG[kind](_c(expr)).over(w) for name, (kind, expr) in specs.items()})

    # null keys are equal inside a struct, so that the join can use plain equality
    at = ["_key", BUCKET] if keys else [BUCKET]
    d = df.withColumn(BUCKET, bucket)
    if keys:
        d = d.withColumn("_key", F.struct(*keys))
    w_local = Window.partitionBy(*at).orderBy(*order).rowsBetween(Window.unboundedPreceding, hi)
    local = d.withColumns({
        f"_loc_{name}": _AGG[kind](_c(expr)).over(w_local)
        for name, (kind, expr) in specs.items()})

    # Bucket totals are a separate aggregate of the (column-pruned) input,
    # reduced map-side before their small shuffle.
    partial = d.groupBy(*at).agg(*[
        _AGG[kind](_c(expr)).alias(f"_part_{name}")
        for name, (kind, expr) in specs.items()])
    w_carry = Window.partitionBy(*at[:-1]).orderBy(BUCKET).rowsBetween(
        Window.unboundedPreceding, -1)
    carry = partial.select(
        *at, *[_MERGE[kind](F.col(f"_part_{name}")).over(w_carry).alias(f"_carry_{name}")
               for name, (kind, _) in specs.items()])
    out = local.join(carry, on=at, how="left").withColumns({
        name: _combine(kind, F.col(f"_carry_{name}"), F.col(f"_loc_{name}"))
        for name, (kind, _) in specs.items()})
    return out.select(*df.columns, *[name for name in specs if name not in df.columns])


def last_before(order_fields: Iterable, value) -> Column:
    """A struct whose maximum over a frame is the frame's last row; read the
    value back with ``.getField("v")``."""
    fields = [_c(f).alias(f"o{i}") for i, f in enumerate(order_fields)]
    return F.struct(*fields, _c(value).alias("v"))
