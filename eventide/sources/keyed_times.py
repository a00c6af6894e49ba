"""Socket lines ``<key> <epoch seconds>`` as typed keyed times.

The line is split at each single space (two spaces make an empty field).  It
is valid when it has at least two fields, the first is non-empty and the
second is a base-10 integer that fits 64 bits; further fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from eventide.functions.parsing import epoch_seconds_to_ts, strict_long


def _classified(lines: DataFrame, value_col: str) -> DataFrame:
    fields = F.split(F.col(value_col), " ", -1)
    seconds = strict_long(F.get(fields, 1))
    valid = (F.size(fields) >= 2) & (F.get(fields, 0) != "") & seconds.isNotNull()
    return lines.select(
        "seq", F.col(value_col).alias("line"), F.coalesce(valid, F.lit(False)).alias("valid"),
        F.get(fields, 0).alias("key"), epoch_seconds_to_ts(seconds).alias("ts"))


def parse_keyed_times(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """One row per valid line: ``seq, key, ts``."""
    return _classified(lines, value_col).where("valid").select("seq", "key", "ts")


def keyed_time_rejects(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """The quarantine: ``seq`` and the unchanged line of every invalid line."""
    return _classified(lines, value_col).where(~F.col("valid")).select("seq", "line")
