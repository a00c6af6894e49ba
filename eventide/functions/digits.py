"""Digits of an id suffix, for filters on sensor numbers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def digit_suffix(id_col) -> Column:
    """Text after the first '_' of an id, or null when there is no '_'."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    pos = F.instr(c, "_")
    return F.when(pos > 0, c.substr(pos + 1, F.length(c)))


def digit_sum(id_col) -> Column:
    """Sum of the ASCII digits of the suffix; null when the id is malformed.

    An id is well formed when it contains '_' and everything after the first
    '_' is one or more ASCII digits.
    """
    suffix = digit_suffix(id_col)
    ok = F.coalesce(suffix.rlike(r"^[0-9]+\z"), F.lit(False))
    chars = F.split(suffix, "")
    total = F.aggregate(chars, F.lit(0), lambda acc, ch: acc + (F.ascii(ch) - F.lit(48)))
    return F.when(ok, total)
