"""Tables that a stream job keeps exact, however late a row arrives.

Such a table is cut into parts, mostly by range of event time. A micro-batch only
reads and writes the parts that its rows touch, so its cost follows the new rows
and not the size of the table, and nothing is forgotten because time has passed.

Micro-batch ``k`` writes to ``part=<p>/batch_id=<k>`` and reads only what earlier
batches have written. If it fails and runs again, it finds the same rows and
replaces its own folders, so a restart neither loses nor repeats anything.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.scan import time_bucket
from eventide.operators.windows import duration_micros
from eventide.session import make_dirs, matching_paths, remove_path
from eventide.streaming.runner import StreamFolders


def time_part(ts, width: str) -> Column:
    """The part that holds a time, for parts as long as ``width``."""
    return time_bucket(ts, duration_micros(width))


def parts_of(rows: DataFrame, part: Column) -> list[int]:
    """The parts that rows fall into: a short list, as parts are ranges."""
    return [r[0] for r in rows.select(part).distinct().collect()]


@dataclass
class PartTable:
    """A parquet table in parts. Rows are added to a part, or, if the table is
    ``corrected``, each batch writes a part anew and its last version counts."""
    path: str
    schema: str
    corrected: bool = False
    written: dict[int, list[int]] = field(default_factory=lambda: defaultdict(list))

    def versions(self, spark: SparkSession, since: int = 0, before: int | None = None,
                 parts: Iterable[int] | None = None) -> dict[int, list[int]]:
        """By part, the batches that have written it, in order."""
        if parts is not None and not (parts := sorted(set(parts))):
            return {}
        chosen = "*" if parts is None else "{" + ",".join(map(str, parts)) + "}"
        found = defaultdict(list)
        for path in matching_paths(spark, os.path.join(self.path, f"part={chosen}", "batch_id=*")):
            part, batch_id = (int(name.rpartition("=")[2]) for name in path.split("/")[-2:])
            if since <= batch_id and (before is None or batch_id < before):
                found[part].append(batch_id)
        return {part: sorted(batches) for part, batches in found.items()}

    def rows(self, spark: SparkSession, since: int = 0, before: int | None = None,
             parts: Iterable[int] | None = None) -> DataFrame:
        """The rows of these batches and parts."""
        paths = [os.path.join(self.path, f"part={part}", f"batch_id={b}")
                 for part, batches in self.versions(spark, since, before, parts).items()
                 for b in (batches[-1:] if self.corrected else batches)]
        if not paths:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*paths)

    def write(self, rows: DataFrame, part: Column, batch_id: int, replaced: Iterable[int] = ()) -> None:
        """Write a batch's rows. Parts in ``replaced`` get a new version even if no
        row is left in them."""
        spark = rows.sparkSession
        for p in replaced:
            make_dirs(spark, os.path.join(self.path, f"part={p}", f"batch_id={batch_id}"))
        (rows.withColumns({"part": part, "batch_id": F.lit(batch_id)}).hint("rebalance", "part")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("part", "batch_id").parquet(self.path))
        for p in replaced:
            self._forget(spark, p, batch_id)

    def _forget(self, spark: SparkSession, part: int, batch_id: int) -> None:
        """Remove versions of a part that this run has written itself, but for the
        last three, which a repeated batch or a reader may still need."""
        versions = self.written[part]
        versions.append(batch_id)
        while len(versions) > 3:
            remove_path(spark, os.path.join(self.path, f"part={part}", f"batch_id={versions.pop(0)}"))


def start(stream: DataFrame, folders: StreamFolders, step: Callable[[DataFrame, int], None],
          **trigger) -> StreamingQuery:
    """Start a job that gives each micro-batch to ``step`` and has no other state.
    ``trigger`` is that of the stream: with ``processingTime`` the job keeps running
    and looks for new rows that often."""
    def run(batch: DataFrame, batch_id: int) -> None:
        # streams switch this off for operators with state, of which there are none
        batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        step(batch, batch_id)

    return (stream.writeStream.foreachBatch(run).option("checkpointLocation", folders.checkpoint)
            .trigger(**trigger).start())


def catch_up(stream: DataFrame, folders: StreamFolders, step: Callable[[DataFrame, int], None],
             every: str | None = None, one_batch: bool = False) -> None:
    """Run a job until it has taken in all rows that are there now, or just the next
    micro-batch, then stop it. With ``every`` it runs as it does in service."""
    query = start(stream, folders, step, **({"processingTime": every} if every else {"once": True} if one_batch
                                            else {"availableNow": True}))
    try:
        if every:
            query.processAllAvailable()
        else:
            query.awaitTermination()
    finally:
        query.stop()
