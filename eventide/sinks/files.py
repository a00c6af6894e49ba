"""Parquet tables: results, quarantines and per-route folders."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                mode: str = "overwrite") -> None:
    """Write a result as parquet.  With ``partition_by`` each value gets its
    own folder, so later readers prune by it; dynamic partition overwrite
    replaces only the partitions this run writes, which makes a rerun of
    the same input idempotent."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = (writer.partitionBy(*partition_by)
                  .option("partitionOverwriteMode", "dynamic"))
    writer.parquet(path)


def write_routes(routed: DataFrame, path: str, route_col: str = "route") -> None:
    """One folder per route (``route=main``, ``route=low`` ...) in one pass."""
    write_table(routed, path, partition_by=[route_col])
