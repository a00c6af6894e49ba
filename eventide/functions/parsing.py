"""Strict number parsing.

Text fields are read by position and must be exactly a base-10 integer
(optional leading '-', digits only) or a plain decimal; anything else is
null, so the caller can route the row to a quarantine instead of failing
the job.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

INTEGER_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_strict_integer(c) -> Column:
    """True when the text is an optional '-' followed by digits and fits 64 bits."""
    return _try_long(_col(c)).isNotNull()


def _try_long(c: Column) -> Column:
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def strict_long(c) -> Column:
    """The 64-bit integer the text spells exactly, else null."""
    return _try_long(_col(c))


def is_plain_decimal(c) -> Column:
    """Optional sign, digits, optional '.digits'; no exponent or spaces."""
    return F.coalesce(_col(c).rlike(DECIMAL_PATTERN), F.lit(False))


def epoch_seconds_to_ts(seconds) -> Column:
    """Epoch seconds to a timestamp; null when out of the timestamp range."""
    return F.timestamp_micros(F.try_multiply(_col(seconds), F.lit(1_000_000)))


def epoch_millis_to_ts(millis) -> Column:
    """Epoch milliseconds to a timestamp; null when out of the timestamp range."""
    return F.timestamp_micros(F.try_multiply(_col(millis), F.lit(1_000)))


def epoch_millis(ts) -> Column:
    """Whole epoch milliseconds of a timestamp, rounded down."""
    micros = F.unix_micros(_col(ts))
    # exact: the difference is a multiple of 1000 well inside 2**53
    return ((micros - F.pmod(micros, F.lit(1000))) / F.lit(1000)).cast("bigint")
