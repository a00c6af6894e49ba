"""Continuous forms of the jobs, on Structured Streaming.

Each function reads its tables from ``folder`` as streams (new files under
``<folder>/<table>/`` are picked up; a single ``<table>.parquet`` is read as
one file), runs until it has caught up with checkpoints under the shared
``spark.checkpoint.dir``, marks the input complete when ``finish`` is set
(by default for runs without a ``run_id``; others stay open for more input),
and returns the rows the job has written.  Running it again with the same
``run_id`` resumes from the checkpoint: nothing is lost or written twice.

Keyed jobs release rows in event-time order once the watermark, ``delay``
behind the latest time seen, has passed them; rows more than ``delay`` out
of order are the limit of that guarantee.  Jobs whose late-row rule uses
the watermark before every row (views behind the ascending watermark, the
allowed-lateness counts) compute that watermark exactly per micro-batch in
a first stage, so their result does not depend on batch boundaries at all.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from eventide.functions.text import space_tokens
from eventide.operators.windows import duration_micros
from eventide.sinks import jdbc
from eventide.sources.behavior_log import parse_behavior_log
from eventide.sources.keyed_times import parse_keyed_times
from eventide.streaming import jobs, replay
from eventide.streaming.parts import PartTable
from eventide.streaming.runner import (
    END_FLAG, finish_input, new_job, read_output, refuse_if_finished, run_until_caught_up,
    stream_lines, stream_table, with_end_of_input,
)

SENSOR_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("sensor_id", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("temperature", T.DoubleType())])
SMOKE_SCHEMA = "seq bigint, level string, ts timestamp"
GATE_SCHEMA = "sensor_id string, duration_ms bigint, ts timestamp"
LINES_SCHEMA = "seq bigint, value string"
LOG_SCHEMA = "seq bigint, line string"
LOGIN_SCHEMA = "seq bigint, user_id string, ip string, event_type string, ts timestamp"
ORDER_SCHEMA = "order_id bigint, user_id string, event_type string, ts timestamp"

DEFAULT_DELAY = "10 minutes"
FIRE_SHARDS = 16


def _schema(ddl) -> T.StructType:
    return ddl if isinstance(ddl, T.StructType) else T.StructType.fromDDL(ddl)


def _stream(spark, folder, name, schema, max_files):
    return stream_table(spark, folder, name, _schema(schema), max_files)


# ---------------------------------------------------------------- keyed replays

def rising_alert_stream(spark: SparkSession, folder: str, delay: str = DEFAULT_DELAY,
                        max_files: int | None = None, run_id: str | None = None,
                        finish: bool | None = None) -> DataFrame:
    """The rising-temperature alert with per-sensor state and event-time deadlines."""
    folders = new_job(spark, "rising_alert_stream", run_id)
    rows = (_stream(spark, folder, "sensor_readings", SENSOR_SCHEMA, max_files)
            .where(F.col("temperature").isNotNull())
            .withColumn("kind", F.lit(replay.RisingAlert.READING)))
    return jobs.keyed_replay(
        spark, rows, folders, ["sensor_id"], replay.RisingAlert(duration_micros("1 second")),
        ["temperature"], "sensor_id string, alert_ts timestamp, armed_seq long", delay, finish)


def failed_login_stream(spark: SparkSession, folder: str, delay: str = DEFAULT_DELAY,
                        max_files: int | None = None, run_id: str | None = None,
                        finish: bool | None = None) -> DataFrame:
    """Three adjacent failed logins within 5 s, keeping only the last two
    events per user as state."""
    folders = new_job(spark, "failed_login_stream", run_id)
    rows = _stream(spark, folder, "login_events", LOGIN_SCHEMA, max_files).withColumn("kind", F.lit(1))
    return jobs.keyed_replay(
        spark, rows, folders, ["user_id"], replay.FailedLogins(duration_micros("5 seconds")),
        ["event_type", "ip"],
        "user_id string, first_seq long, first_ts timestamp, last_ts timestamp, "
        "ip1 string, ip2 string, ip3 string", delay, finish)


def gated_readings_stream(spark: SparkSession, folder: str, delay: str = DEFAULT_DELAY,
                          max_files: int | None = None, run_id: str | None = None,
                          finish: bool | None = None) -> DataFrame:
    """Readings passed while their sensor's gate is open; controls open it
    and schedule a close as an event-time timer."""
    folders = new_job(spark, "gated_readings_stream", run_id)
    readings = (_stream(spark, folder, "sensor_readings", SENSOR_SCHEMA, max_files)
                .withColumn("kind", F.lit(replay.Gate.READING))
                .withColumn("duration_ms", F.lit(None).cast("bigint")))
    controls = (_stream(spark, folder, "gate_controls", GATE_SCHEMA, max_files)
                .where(F.col("duration_ms") > 0)
                .select("sensor_id", "ts", "duration_ms",
                        F.lit(replay.Gate.OPEN).alias("kind"),
                        F.lit(None).cast("bigint").alias("seq"),
                        F.lit(None).cast("double").alias("temperature")))
    return jobs.keyed_replay(
        spark, [readings, controls], folders, ["sensor_id"], replay.Gate(), ["temperature", "duration_ms"],
        "seq long, sensor_id string, ts timestamp, temperature double", delay, finish)


def fire_alert_stream(spark: SparkSession, folder: str, delay: str = DEFAULT_DELAY,
                      shards: int = FIRE_SHARDS, max_files: int | None = None,
                      run_id: str | None = None, finish: bool | None = None) -> DataFrame:
    """Readings above 100 while the site's latest smoke level is HIGH.

    The smoke level is shared by every sensor, so readings are spread over
    ``shards`` keys by ``seq`` and every smoke row is copied to all shards;
    a sensor first seen after a smoke row still sees it, and no key holds
    all readings.
    """
    folders = new_job(spark, "fire_alert_stream", run_id)
    hot = (_stream(spark, folder, "sensor_readings", SENSOR_SCHEMA, max_files)
           .where(F.col("temperature") > 100)
           .select("seq", "sensor_id", "ts", "temperature",
                   F.lit(None).cast("string").alias("level"),
                   F.lit(replay.LatestLevel.READING).alias("kind"),
                   F.pmod(F.xxhash64("seq"), F.lit(shards)).alias("shard")))
    smoke = (_stream(spark, folder, "smoke_levels", SMOKE_SCHEMA, max_files)
             .select("seq", F.lit(None).cast("string").alias("sensor_id"), "ts",
                     F.lit(None).cast("double").alias("temperature"), "level",
                     F.lit(replay.LatestLevel.CONTROL).alias("kind"),
                     F.explode(F.sequence(F.lit(0).cast("bigint"),
                                          F.lit(shards - 1).cast("bigint"))).alias("shard")))
    return jobs.keyed_replay(
        spark, [hot, smoke], folders, ["shard"], replay.LatestLevel("LOW", "HIGH"),
        ["sensor_id", "temperature", "level"],
        "seq long, sensor_id string, ts timestamp, temperature double", delay, finish)


def unpaid_orders_stream(spark: SparkSession, folder: str, delay: str = DEFAULT_DELAY,
                         max_files: int | None = None, run_id: str | None = None,
                         finish: bool | None = None) -> DataFrame:
    """Order timeouts: each distinct create emitted once its 5 s pass
    without a payment, never retracted."""
    folders = new_job(spark, "unpaid_orders_stream", run_id)
    events = (_stream(spark, folder, "order_events", ORDER_SCHEMA, max_files)
              .where(F.col("event_type").isin("create", "pay"))
              .withColumn("kind", F.when(F.col("event_type") == "create",
                                         F.lit(replay.PaymentTimeout.CREATE))
                          .otherwise(F.lit(replay.PaymentTimeout.PAY)))
              .withColumn("seq", F.lit(None).cast("bigint")))
    return jobs.keyed_replay(
        spark, events, folders, ["order_id"], replay.PaymentTimeout(duration_micros("5 seconds")),
        ["user_id"], "order_id long, user_id string, created_ts timestamp, timeout_ts timestamp",
        delay, finish)


# ------------------------------------------------------- native aggregations

def word_count_stream(spark: SparkSession, path: str, max_files: int | None = None,
                      run_id: str | None = None) -> DataFrame:
    """Running word totals over the text files that land in a folder, kept in
    checkpointed state and in a table with one row per word."""
    folders = new_job(spark, "word_count_stream", run_id)
    table = PartTable(folders.output, "word string, n bigint", corrected=True)
    counts = (stream_lines(spark, path, max_files).select(F.explode(space_tokens("value")).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    run_until_caught_up(counts, folders, output_mode="update", foreach_batch=jobs.fold_updates(table, ["word"]))
    return table.rows(spark)


def sensor_extremes_stream(spark: SparkSession, folder: str, max_files: int | None = None,
                           run_id: str | None = None) -> DataFrame:
    """Per-sensor reading count and temperature extremes in checkpointed state."""
    folders = new_job(spark, "sensor_extremes_stream", run_id)
    table = PartTable(folders.output, "sensor_id string, readings bigint, min_temperature double, "
                      "max_temperature double", corrected=True)
    readings = _stream(spark, folder, "sensor_readings", SENSOR_SCHEMA, max_files)
    agg = readings.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"), F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"))
    run_until_caught_up(agg, folders, output_mode="update", foreach_batch=jobs.fold_updates(table, ["sensor_id"]))
    return table.rows(spark)


# ------------------------------------------ exact watermark, two stages

def _views_classified(kind: str):
    """Stage one of the view jobs: keep each view for every window whose
    end is later than the largest time of all earlier views."""
    def classify(traced: DataFrame) -> DataFrame:
        if kind == "sliding":
            starts = F.explode(F.sequence(F.lit(0), F.lit(11)))
            base = F.unix_micros(F.window("ts", "5 minutes").start)
            out = traced.withColumn("_i", starts).withColumn(
                "window_start", F.timestamp_micros(base - F.col("_i").cast("bigint") * 300_000_000))
            size = 3_600_000_000
        else:
            out = traced.withColumn("window_start", F.window("ts", "1 hour").start)
            size = 3_600_000_000
        end_us = F.unix_micros("window_start") + F.lit(size)
        keep = F.col("prior_max").isNull() | (end_us > F.unix_micros("prior_max"))
        return out.where(keep).select("window_start", "item_id", "user_id", "ts")
    return classify


def _view_stage(spark, folder, folders, kind, max_files):
    refuse_if_finished(spark, folders)
    lines = _stream(spark, folder, "behavior_log", LOG_SCHEMA, max_files)
    views = parse_behavior_log(lines).where(F.col("behavior") == "pv")
    stage = folders.stage("stage")
    progress = folders.stage("progress")
    run_until_caught_up(views, stage, foreach_batch=jobs.classify_against_watermark(
        stage.output, progress.output, _views_classified(kind)))
    return stage


def _closing_stream(spark, folders, stage, size: str):
    kept = jobs.stage_stream(spark, stage.output,
                             "window_start timestamp, item_id string, user_id string, ts timestamp")
    # The end-of-input row is not filtered out: a filter would be pushed
    # below the watermark and hide the row from it.  It forms its own group
    # at the end of time, which never closes and is never emitted.
    return (with_end_of_input(spark, kept, folders, "window_start")
            .withWatermark("window_start", size))


def _finish(spark, folders, query_df, writer, finish):
    run_until_caught_up(query_df, folders, foreach_batch=writer)
    if folders.finishes(finish):
        finish_input(spark, folders, "window_start",
                     lambda: run_until_caught_up(query_df, folders, foreach_batch=writer))


def _append_batches(path):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))
    return write


def page_views_stream(spark: SparkSession, folder: str, max_files: int | None = None,
                      run_id: str | None = None, finish: bool | None = None) -> DataFrame:
    """Hourly views, views behind the ascending watermark dropped; each
    hour is emitted once, when it closes."""
    folders = new_job(spark, "page_views_stream", run_id)
    stage = _view_stage(spark, folder, folders, "tumbling", max_files)
    counts = (_closing_stream(spark, folders, stage, "1 hour")
              .groupBy("window_start").agg(F.count(F.lit(1)).alias("views"))
              .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR"))
                      .alias("window_end"), "views"))
    _finish(spark, folders, counts, _append_batches(folders.output), finish)
    return jobs.rows_of_batches(spark, folders.output,
                                "window_start timestamp, window_end timestamp, views bigint")


def unique_visitors_stream(spark: SparkSession, folder: str, max_files: int | None = None,
                           run_id: str | None = None, finish: bool | None = None) -> DataFrame:
    """Distinct viewing users per hour, counted when the hour closes."""
    folders = new_job(spark, "unique_visitors_stream", run_id)
    stage = _view_stage(spark, folder, folders, "tumbling", max_files)
    per_user = (_closing_stream(spark, folders, stage, "1 hour")
                .groupBy("window_start", "user_id").agg(F.count(F.lit(1)).alias("_n")))
    out_path = folders.output

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("window_start").agg(F.count(F.lit(1)).alias("visitors"))
         .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR"))
                 .alias("window_end"), "visitors")
         .write.mode("overwrite").parquet(os.path.join(out_path, f"batch_id={batch_id}")))
    _finish(spark, folders, per_user, write, finish)
    return jobs.rows_of_batches(spark, folders.output,
                                "window_start timestamp, window_end timestamp, visitors bigint")


def hot_items_stream(spark: SparkSession, folder: str, max_files: int | None = None,
                     run_id: str | None = None, finish: bool | None = None) -> DataFrame:
    """Top three items per sliding hour, counted from views not behind the
    ascending watermark for that window; each window is ranked once, when
    it closes."""
    folders = new_job(spark, "hot_items_stream", run_id)
    stage = _view_stage(spark, folder, folders, "sliding", max_files)
    counts = (_closing_stream(spark, folders, stage, "1 hour")
              .groupBy("window_start", "item_id").agg(F.count(F.lit(1)).alias("views"))
              .withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 HOUR")))
    writer = jobs.rank_batch(folders.output, "window_start",
                             [F.col("views").desc(), F.col("item_id").asc()], 3,
                             ["window_start", "window_end", "rank", "item_id", "views"])
    _finish(spark, folders, counts, writer, finish)
    return jobs.rows_of_batches(
        spark, folders.output,
        "window_start timestamp, window_end timestamp, rank int, item_id string, views bigint")


def tumbling_key_count_stream(spark: SparkSession, folder: str, disorder: str = "5 seconds",
                              max_files: int | None = None, run_id: str | None = None,
                              finish: bool | None = None) -> DataFrame:
    """Per-key counts in 5 s windows over the timed lines read as a stream,
    tolerating ``disorder``; each window is emitted once, when it closes.

    Stage one keeps a row when its window's last millisecond is after the
    watermark before it (largest earlier time minus ``disorder`` minus
    1 ms); stage two counts the kept rows and emits a window once the
    stream's watermark passes it.
    """
    folders = new_job(spark, "tumbling_key_count_stream", run_id)
    refuse_if_finished(spark, folders)
    rows = parse_keyed_times(_stream(spark, folder, "timed_lines", LINES_SCHEMA, max_files))
    lag_us = duration_micros(disorder) + 1000

    def classify(traced: DataFrame) -> DataFrame:
        w = F.window("ts", "5 seconds")
        keep = (F.col("prior_max").isNull()
                | (F.unix_micros(w.end) - F.lit(1000) > F.unix_micros("prior_max") - F.lit(lag_us)))
        return traced.where(keep).select("key", w.start.alias("window_start"))

    stage = folders.stage("stage")
    run_until_caught_up(rows, stage, foreach_batch=jobs.classify_against_watermark(
        stage.output, folders.stage("progress").output, classify))
    kept = jobs.stage_stream(spark, stage.output, "key string, window_start timestamp")
    window_lag = f"{(duration_micros(disorder) + duration_micros('5 seconds')) // 1000} milliseconds"
    counts = (with_end_of_input(spark, kept, folders, "window_start")
              .withWatermark("window_start", window_lag)
              .groupBy("key", "window_start").agg(F.count(F.lit(1)).alias("rows"))
              .select("key", "window_start",
                      (F.col("window_start") + F.expr("INTERVAL 5 SECONDS")).alias("window_end"),
                      "rows"))
    _finish(spark, folders, counts, _append_batches(folders.output), finish)
    return jobs.rows_of_batches(spark, folders.output,
                                "key string, window_start timestamp, window_end timestamp, "
                                "rows bigint").where(F.col("key").isNotNull())


def allowed_lateness_stream(spark: SparkSession, folder: str, max_files: int | None = None,
                            run_id: str | None = None, finish: bool | None = None) -> DataFrame:
    """Five-second counts per key kept open eight more seconds, with an
    updated count for every absorbed late row.

    Stage one classifies every row against the exact watermark (on time,
    absorbed or dropped).  Stage two counts on-time rows per window and
    emits the count when the window closes; stage three counts each
    window's kept rows in arrival order and emits one update per absorbed
    row.
    """
    folders = new_job(spark, "allowed_lateness_stream", run_id)
    refuse_if_finished(spark, folders.stage("closes"))
    lines = _stream(spark, folder, "timed_lines", LINES_SCHEMA, max_files)
    rows = parse_keyed_times(lines)
    late_us = duration_micros("8 seconds")

    def classify(traced: DataFrame) -> DataFrame:
        w = F.window("ts", "5 seconds")
        last_us = F.unix_micros(w.end) - F.lit(1000)
        wm = F.unix_micros("prior_max") - F.lit(1000)
        status = (F.when(F.col("prior_max").isNull() | (last_us > wm), F.lit(1))
                  .when(wm < last_us + F.lit(late_us), F.lit(2)).otherwise(F.lit(0)))
        return (traced.withColumn("status", status).where(F.col("status") > 0)
                .select("seq", "key", w.start.alias("window_start"), "ts", "status"))

    stage = folders.stage("stage")
    run_until_caught_up(rows, stage, foreach_batch=jobs.classify_against_watermark(
        stage.output, folders.stage("progress").output, classify))
    kept_schema = "seq bigint, key string, window_start timestamp, ts timestamp, status int"

    closes = folders.stage("closes")
    kept = jobs.stage_stream(spark, stage.output, kept_schema)
    on_time = (with_end_of_input(spark, kept, closes, "window_start")
               .withWatermark("window_start", "5 seconds")
               .where(F.col(END_FLAG) | (F.col("status") == 1))
               .groupBy("key", "window_start").agg(F.count(F.lit(1)).alias("rows")))
    run_until_caught_up(on_time, closes, foreach_batch=_append_batches(closes.output))
    if folders.finishes(finish):
        finish_input(spark, closes, "window_start",
                     lambda: run_until_caught_up(on_time, closes,
                                                 foreach_batch=_append_batches(closes.output)))

    updates = folders.stage("updates")
    jobs.use_rocksdb_state(spark)
    counted = (jobs.stage_stream(spark, stage.output, kept_schema)
               .groupBy("key", "window_start")
               .transformWithStateInPandas(replay.ArrivalCounter(), "key string, "
                                           "window_start timestamp, rows long, is_update boolean",
                                           "append", "None"))
    run_until_caught_up(counted, updates)
    firsts = jobs.rows_of_batches(spark, closes.output,
                                  "key string, window_start timestamp, rows bigint")
    firsts = firsts.withColumn("is_update", F.lit(False))
    later = read_output(spark, updates, "key string, window_start timestamp, rows bigint, "
                                        "is_update boolean")
    both = firsts.unionByName(later)
    return both.select("key", "window_start",
                       (F.col("window_start") + F.expr("INTERVAL 5 SECONDS")).alias("window_end"),
                       "rows", "is_update")


# SQL over the same tables that states what the view jobs above return; the
# tests compare each job with it.
def _views_behind_watermark_sql(slide_windows: int, size_s: int, slide_s: int) -> str:
    from eventide.plans.clickstream import VALID_BEHAVIOR_ROWS_SQL
    return f"""
WITH valid AS ({VALID_BEHAVIOR_ROWS_SQL}),
views AS (
  SELECT *, max(epoch_us(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                                                        AND 1 PRECEDING) AS prior_us
  FROM valid WHERE behavior = 'pv'
),
expanded AS (
  SELECT item_id, user_id, prior_us,
         (epoch_us(ts) // {slide_s * 1_000_000} - i) * {slide_s * 1_000_000} AS start_us
  FROM views, range({slide_windows}) AS offsets(i)
)
SELECT to_timestamp(0) + to_microseconds(start_us) AS window_start,
       to_timestamp(0) + to_microseconds(start_us + {size_s * 1_000_000}) AS window_end,
       item_id, user_id
FROM expanded
WHERE prior_us IS NULL OR start_us + {size_s * 1_000_000} > prior_us
"""


PAGE_VIEWS_STREAM_SQL = f"""
WITH counted AS ({_views_behind_watermark_sql(1, 3600, 3600)})
SELECT window_start, window_end, count(*) AS views FROM counted GROUP BY ALL
"""

UNIQUE_VISITORS_STREAM_SQL = f"""
WITH counted AS ({_views_behind_watermark_sql(1, 3600, 3600)})
SELECT window_start, window_end, count(DISTINCT user_id) AS visitors FROM counted GROUP BY ALL
"""

HOT_ITEMS_STREAM_SQL = f"""
WITH counted AS ({_views_behind_watermark_sql(12, 3600, 300)}),
per_item AS (
  SELECT window_start, window_end, item_id, count(*) AS views FROM counted GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY views DESC, item_id) AS rank
  FROM per_item
)
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, item_id, views
FROM ranked WHERE rank <= 3
"""

SENSOR_EXTREMES_SQL = """
SELECT sensor_id, count(*) AS readings, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature
FROM sensor_readings GROUP BY sensor_id
"""


def upsert_latest_temps_stream(spark: SparkSession, folder: str, url: str, target: str = "temps",
                               key_out: str = "id", value_out: str = "temp",
                               order_out: tuple[str, str] = ("ts", "seq"),
                               properties: dict | None = None, max_files: int | None = None,
                               run_id: str | None = None) -> None:
    """Keep a database table at each sensor's latest temperature as readings
    stream in: every micro-batch is reduced to one row per sensor and merged
    in one statement that only replaces a row with a newer reading, so
    replays and out-of-order batches leave the same table."""
    folders = new_job(spark, "upsert_latest_temps_stream", run_id)
    readings = _stream(spark, folder, "sensor_readings", SENSOR_SCHEMA, max_files)
    run_until_caught_up(readings, folders, foreach_batch=jdbc.upsert_stream_batch(
        url, target, "sensor_id", "temperature", key_out=key_out, value_out=value_out,
        order_out=order_out, properties=properties))
