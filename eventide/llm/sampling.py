"""Bounded samples of rows, to fit models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTS = 1 << 30


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows, never more, chosen by a hash of ``key``, so that
    reruns agree. If there are fewer rows, all of them."""
    share = size / max(1, rows.select(key).count())
    if share < 1:
        # a little less than the share, so that the limit hardly ever cuts
        rows = rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(_PARTS)) < int(0.95 * share * _PARTS))
    return rows.limit(size)
