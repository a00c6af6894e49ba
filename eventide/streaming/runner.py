"""Running a streaming job over a folder of files, with checkpoints.

A job reads new files from a folder, keeps its progress and state in a
checkpoint under the shared ``spark.checkpoint.dir``, and appends to a
parquet table, so it can be stopped and restarted without losing or
repeating output.  ``run_until_caught_up`` processes what is there now
(``availableNow``) and returns; the same query runs continuously with a
processing-time trigger.

Bounded replays need one more step: event-time operators emit a window or
fire a timer only when the watermark passes it, and the watermark only
moves with new rows.  ``drain`` marks the input complete by writing one
end-of-input row to the job's own control folder; the row carries a time
far in the future, moves the watermark past everything and is then
ignored, like the final watermark at the end of a bounded stream.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from eventide.session import job_folder, make_dirs, path_exists

END_OF_INPUT_TS = "2200-01-01 00:00:00"
END_FLAG = "_end_of_input"


@dataclass
class StreamFolders:
    """Where one job keeps its checkpoint, control rows and output. A job that
    was given a run id ``stays_open`` for more input, unless told to finish."""
    root: str
    stays_open: bool = False

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "checkpoint")

    @property
    def control(self) -> str:
        return os.path.join(self.root, "control")

    @property
    def output(self) -> str:
        return os.path.join(self.root, "output")

    def stage(self, name: str) -> "StreamFolders":
        return StreamFolders(os.path.join(self.root, name), self.stays_open)

    def finishes(self, finish: bool | None) -> bool:
        """Whether this run marks the input complete."""
        return not self.stays_open if finish is None else finish


def new_job(spark: SparkSession, name: str, run_id: str | None = None) -> StreamFolders:
    return StreamFolders(job_folder(spark, name, run_id), run_id is not None)


def refuse_if_finished(spark: SparkSession, folders: StreamFolders) -> None:
    """A finished job has closed all windows and timers, so later input would be
    dropped without a word; raise an error instead."""
    if path_exists(spark, os.path.join(folders.root, "finished")):
        raise RuntimeError(f"the input of this job was marked complete, so it takes no more: {folders.root}")


def stream_table(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` in ``folder``: either the single
    file ``<name>.parquet`` or the parquet files under a ``<name>``
    folder, where new files are picked up as they land."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table_dir = os.path.join(folder, name)
    if not path_exists(spark, os.path.join(folder, f"{name}.parquet")):
        return reader.option("recursiveFileLookup", "true").parquet(table_dir)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def with_end_of_input(spark: SparkSession, stream: DataFrame, folders: StreamFolders,
                      ts: str) -> DataFrame:
    """Union the job's control folder into ``stream`` and add ``_end_of_input``.

    Control rows carry only the time column; every other column is null.
    Put ``withWatermark`` after this union so the end-of-input row moves the
    watermark. A job with several inputs does this for each of them.
    """
    make_dirs(spark, folders.control)
    control_schema = T.StructType([T.StructField(ts, T.TimestampType())])
    control = (spark.readStream.schema(control_schema).option("recursiveFileLookup", "true")
               .parquet(folders.control)
               .withColumn(END_FLAG, F.lit(True)))
    data = stream.withColumn(END_FLAG, F.lit(False))
    return data.unionByName(control, allowMissingColumns=True)


def drain(spark: SparkSession, folders: StreamFolders, ts: str) -> None:
    """Write the end-of-input row for a job that reads ``with_end_of_input``."""
    path = os.path.join(folders.control, "end")
    (spark.range(1).select(F.to_timestamp(F.lit(END_OF_INPUT_TS)).alias(ts))
     .write.mode("overwrite").parquet(path))


def finish_input(spark: SparkSession, folders: StreamFolders, ts: str, rerun) -> None:
    """Mark the input complete and let the job emit everything still open.

    The end-of-input row moves the watermark; the trigger then runs one more
    batch without data, in which operators evict their state and timers fire.
    """
    drain(spark, folders, ts)
    rerun()
    make_dirs(spark, os.path.join(folders.root, "finished"))


def run_until_caught_up(query_df: DataFrame, folders: StreamFolders, output_mode: str = "append",
                        foreach_batch=None, name: str | None = None,
                        state_partitions: int | None = None):
    """Process everything available now, then stop.  Output goes to
    ``folders.output`` as parquet (or to ``foreach_batch``).

    A stream's state partitions are fixed when it first starts and kept in
    its checkpoint; they default to the cluster's parallelism (one state
    store per core), not the batch shuffle setting.
    """
    spark = query_df.sparkSession
    partitions = state_partitions or spark.sparkContext.defaultParallelism
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        return _run(query_df, folders, output_mode, foreach_batch, name)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def _run(query_df, folders, output_mode, foreach_batch, name):
    writer = (query_df.writeStream.outputMode(output_mode)
              .option("checkpointLocation", folders.checkpoint)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format("parquet").option("path", folders.output)
    query = writer.start()
    try:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    finally:
        if query.isActive:
            query.stop()
    return query


def read_output(spark: SparkSession, folders: StreamFolders, schema: T.StructType | str) -> DataFrame:
    """The rows the job has appended so far."""
    return spark.read.schema(schema).parquet(folders.output)


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded text lines: every new file in ``folder`` adds its lines
    (column ``value``).  This replaces a socket source, which runs on the
    driver and cannot be replayed after a failure."""
    reader = spark.readStream.option("recursiveFileLookup", "true").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder)


def with_event_time(df: DataFrame, ts, delay: str = "0 seconds", column: str = "ts") -> DataFrame:
    """Use ``ts`` (a column or expression) as event time and tolerate
    ``delay`` of disorder.  The watermark lags by ``delay`` plus 1 ms, so
    rows exactly at the largest time seen are never treated as late; with
    no delay this is the ascending-time case."""
    from eventide.operators.windows import duration_micros
    ts_col = F.col(ts) if isinstance(ts, str) else ts
    lag_ms = duration_micros(delay) // 1000 + 1
    return df.withColumn(column, ts_col.cast("timestamp")).withWatermark(column, f"{lag_ms} milliseconds")


def start_console(query_df: DataFrame, output_mode: str = "append", checkpoint: str | None = None):
    """Print a stream's results as they are produced (for inspection)."""
    writer = query_df.writeStream.outputMode(output_mode).format("console")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()
