"""Rendering times and numbers as text, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _session_zone() -> str:
    spark = SparkSession.getActiveSession()
    return spark.conf.get("spark.sql.session.timeZone") if spark else "UTC"


def _utc_wall(ts) -> Column:
    # date_format and to_date render in the session zone; shifting by that
    # zone's offset makes the rendering the UTC wall clock.
    zone = _session_zone()
    ts = _col(ts)
    return ts if zone in ("UTC", "Etc/UTC", "Z", "GMT") else F.to_utc_timestamp(ts, zone)


def utc_text(ts, pattern: str) -> Column:
    """Format a timestamp in UTC with a datetime pattern."""
    return F.date_format(_utc_wall(ts), pattern)


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.to_date(_utc_wall(ts))


def shortest_double_text(x) -> Column:
    """The shortest decimal that reads back as the same double, with at least
    one digit after the point (65.3, 100.0, -4.25); null stays null.

    Tries 1 to 17 fraction digits in turn and keeps the first that round
    trips; values no fixed notation can hold fall back to Spark's own text.
    """
    x = _col(x)
    candidates = []
    for digits in range(1, 18):
        text = F.format_string(f"%.{digits}f", x)
        candidates.append(F.when(text.try_cast("double") == x, text))
    return F.when(x.isNotNull(), F.coalesce(*candidates, x.cast("string")))
