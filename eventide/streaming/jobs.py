"""Building blocks of the continuous jobs.

* :func:`keyed_replay` runs a :class:`~eventide.streaming.replay.Fold` per
  key over time-ordered rows (stateful, event-time timers).
* :func:`fold_updates` keeps the newest values of an update-mode aggregation
  in a table with one row per key.
* :func:`classify_against_watermark` is the first stage of jobs whose late-row
  rule uses the watermark in force before every row (the largest earlier
  event time over all keys): each micro-batch gets the maximum of the
  batches before it from a small progress table, finishes the prefix
  maximum inside the batch with a distributed scan, and writes the rows it
  keeps to a stage table, again one overwritable partition per batch.
"""

from __future__ import annotations

import os
from functools import reduce
from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from eventide.operators import scan
from eventide.session import make_dirs, path_exists
from eventide.streaming.parts import PartTable, parts_of
from eventide.streaming.replay import Fold, OrderedReplay
from eventide.streaming.runner import (
    END_FLAG, StreamFolders, finish_input, read_output, refuse_if_finished, run_until_caught_up, with_end_of_input,
)

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Stateful processors need the RocksDB state store provider."""
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", "") != ROCKSDB:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def keyed_replay(spark: SparkSession, events: DataFrame | Sequence[DataFrame], folders: StreamFolders,
                 key_cols: Sequence[str], fold: Fold, payload_cols: Sequence[str],
                 out_schema: str, delay: str, finish: bool | None = None) -> DataFrame:
    """Run ``fold`` per key over ``events`` (a stream with ``ts, kind, seq``
    and the payload columns, or several such streams), releasing rows in order
    once the watermark, ``delay`` behind the latest time seen, has passed them.
    Each stream has a watermark of its own and the slowest one counts, so a
    stream that runs ahead doesn't make another one late.  With ``finish`` the
    input is then marked complete so pending rows and timers are released; by
    default, only jobs without a run id do this.  Returns everything the job
    has emitted."""
    use_rocksdb_state(spark)
    refuse_if_finished(spark, folders)
    inputs = [events] if isinstance(events, DataFrame) else events
    inputs = [with_end_of_input(spark, one, folders, "ts").withWatermark("ts", delay) for one in inputs]
    src = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), inputs)
    out = (src.groupBy(*key_cols)
           .transformWithStateInPandas(OrderedReplay(fold, "ts", "kind", "seq", payload_cols),
                                       out_schema, "append", "EventTime"))
    run_until_caught_up(out, folders)
    if folders.finishes(finish):
        finish_input(spark, folders, "ts", lambda: run_until_caught_up(out, folders))
    return read_output(spark, folders, out_schema)


def fold_updates(table: PartTable, keys: Sequence[str], shards: int = 16) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer for update-mode output: new values replace the old
    ones of their keys, so the table has one row for each key. It is cut into
    ``shards`` by a hash of the keys."""
    shard = F.pmod(F.xxhash64(*keys), F.lit(shards))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        touched = parts_of(batch, shard)
        kept = table.rows(batch.sparkSession, before=batch_id, parts=touched).join(batch.select(*keys), list(keys), "left_anti")
        table.write(kept.unionByName(batch), shard, batch_id, replaced=touched)
        batch.unpersist()
    return write


def trace_batch(rows: DataFrame, carry: int | None, ts: str = "ts", seq: str = "seq", target_rows: int = 1_000_000) -> DataFrame:
    """Add ``prior_max``, the largest ``ts`` of all rows before each one in ``seq``
    order. ``carry`` is that of earlier micro-batches, in microseconds."""
    bucket = scan.auto_number_bucket(rows, [], seq, target_rows)
    traced = scan.running(rows, [], [F.col(seq)], bucket, {"_prior_us": ("max", F.unix_micros(ts))}, exclusive=True)
    if carry is not None:
        traced = traced.withColumn("_prior_us", F.greatest(F.col("_prior_us"), F.lit(carry)))
    return traced.withColumn("prior_max", F.timestamp_micros("_prior_us")).drop("_prior_us")


def classify_against_watermark(stage_path: str, progress_path: str,
                            classify: Callable[[DataFrame], DataFrame], ts: str = "ts",
                            seq: str = "seq", target_rows: int = 1_000_000):
    """A ``foreachBatch`` function for the first stage of an exact-lateness job.

    ``classify`` receives the batch with ``prior_max`` (the largest ``ts`` of
    all earlier rows, micro-batches before this one included; null for the
    first row) and returns the rows to keep for the next stage.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        carry = None
        if path_exists(spark, progress_path):
            done = (spark.read.schema("max_us bigint, batch_id bigint").parquet(progress_path)
                    .where(F.col("batch_id") < batch_id))
            carry = done.agg(F.max("max_us")).first()[0]
        rows = batch.drop(END_FLAG) if END_FLAG in batch.columns else batch
        traced = trace_batch(rows, carry, ts, seq, target_rows)
        (classify(traced).write.mode("overwrite").parquet(
            os.path.join(stage_path, f"batch_id={batch_id}")))
        top = rows.agg(F.max(F.unix_micros(ts))).first()[0]
        top = max(v for v in (top, carry) if v is not None) if (top is not None or carry is not None) else None
        (spark.createDataFrame([(top, batch_id)], "max_us bigint, batch_id bigint")
         .write.mode("overwrite").parquet(os.path.join(progress_path, f"batch_id={batch_id}")))
    return run


def stage_stream(spark: SparkSession, stage_path: str, schema: str) -> DataFrame:
    """Read the first stage's kept rows as a stream, in the order written."""
    make_dirs(spark, stage_path)
    return (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
            .parquet(stage_path))


def rank_batch(path: str, group: str, order: Sequence, n: int, cols: Sequence[str]):
    """A ``foreachBatch`` writer that keeps the top ``n`` rows per group of
    each batch; used after an append-mode aggregation, which emits every row
    of a closed window in the same batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        w = Window.partitionBy(group).orderBy(*order)
        ranked = batch.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
        ranked.select(*cols).write.mode("overwrite").parquet(
            os.path.join(path, f"batch_id={batch_id}"))
    return write


def rows_of_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows written by a per-batch writer, without the batch column."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
