"""Continuous jobs whose tables are exact however late a row arrives.

Each job reads its tables from ``folder`` as streams, like those in
:mod:`eventide.plans.streams`, and keeps its results in tables cut into parts by
event time (:mod:`eventide.streaming.parts`). A late row is compared with the rows
around it in event time and corrects what was written before. So the result is that
of the batch job over all rows, whatever the micro-batches, the order of delivery,
or where the job was stopped and started again with the same ``run_id``.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.joins import interval_join, latest_state_join
from eventide.operators.windows import duration_micros
from eventide.plans.delivery import PARSE_TOPIC_READINGS_SQL
from eventide.plans.sensors import FIRE_ALERT_SQL, JUMP_ALERT_SQL, RISING_TEMPERATURE_ALERT_SQL, WINDOW_MAX_SQL, WINDOW_MIN_LAST_SQL
from eventide.plans.timed import VALID_KEYED_TIMES_SQL
from eventide.sources import topic
from eventide.sources.keyed_times import parse_keyed_times
from eventide.streaming.jobs import trace_batch
from eventide.streaming.parts import PartTable, catch_up, parts_of, start, time_part
from eventide.streaming.runner import END_FLAG, StreamFolders, finish_input, new_job, stream_table, with_end_of_input

READINGS = "seq bigint, sensor_id string, ts timestamp, temperature double"
ACTIONS = "user_id string, action string, ts timestamp"
HOUR = duration_micros("1 hour")
MESSAGES = "partition int, offset bigint, topic string, key binary, value binary, timestamp timestamp"


# ------------------------------------------------------------- clicks and browses

def click_browse_join_stream(spark: SparkSession, folder: str, max_files: int | None = None,
                             run_id: str | None = None) -> DataFrame:
    """Each click with the same user's browses of the ten minutes before it.

    All clicks and browses are kept by hour. New ones meet each other and the
    earlier ones of the hours around them, so every pair is found by the batch that
    brings its later half.
    """
    folders = new_job(spark, "click_browse_join_stream", run_id)
    seen = PartTable(folders.stage("actions").output, "user_id string, ts timestamp, is_click boolean")
    pairs = PartTable(folders.output, "user_id string, click_ts timestamp, browse_ts timestamp")

    def joined(clicks: DataFrame, browses: DataFrame) -> DataFrame:
        clicks = clicks.where("is_click").select("user_id", F.col("ts").alias("click_ts"))
        browses = browses.where("NOT is_click").select(F.col("user_id").alias("browser"), F.col("ts").alias("browse_ts"))
        found = interval_join(clicks, browses.withColumnRenamed("browser", "user_id"), ["user_id"],
                              "click_ts", "browse_ts", "-10 minutes", "0 minutes")
        return found.select(clicks["user_id"], "click_ts", "browse_ts")

    def join_new(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        seen.write(batch.where("ts IS NOT NULL"), time_part("ts", "1 hour"), batch_id)
        near = {p + d for p in seen.versions(session, since=batch_id) for d in (-1, 0, 1)}
        new, old = seen.rows(session, since=batch_id), seen.rows(session, before=batch_id, parts=near)
        found = joined(new, new.unionByName(old)).unionByName(joined(old, new))
        pairs.write(found, time_part("click_ts", "1 hour"), batch_id)

    both = [stream_table(spark, folder, name, ACTIONS, max_files).select("user_id", "ts", F.lit(is_click).alias("is_click"))
            for name, is_click in (("click_stream", True), ("browse_stream", False))]
    catch_up(both[0].unionByName(both[1]), folders, join_new)
    return pairs.rows(spark)


# ------------------------------------------------------------------ sensor windows

SENSOR_WINDOWS_SQL = f"""
SELECT sensor_id, window_start, window_end, min_temperature, max_temperature, last_ts, readings
FROM ({WINDOW_MIN_LAST_SQL}) JOIN ({WINDOW_MAX_SQL}) USING (sensor_id, window_start, window_end)
"""


def _window_table(folders: StreamFolders) -> PartTable:
    return PartTable(folders.output, "sensor_id string, window_start timestamp, min_temperature double, "
                     "max_temperature double, last_seq bigint, last_ts timestamp, readings bigint", corrected=True)


def start_sensor_windows(spark: SparkSession, folder: str, run_id: str, every: str = "10 seconds",
                         max_files: int | None = None) -> StreamingQuery:
    """Keep the five-second extremes of each sensor up to date until stopped."""
    folders = new_job(spark, "sensor_windows_stream", run_id)
    stream = stream_table(spark, folder, "sensor_readings", READINGS, max_files)
    return start(stream, folders, _merge_windows(folders), processingTime=every)


def _merge_windows(folders: StreamFolders):
    table, part = _window_table(folders), time_part("window_start", "1 hour")

    def merged(rows: DataFrame) -> DataFrame:
        return rows.groupBy("sensor_id", "window_start").agg(
            F.min("min_temperature").alias("min_temperature"), F.max("max_temperature").alias("max_temperature"),
            F.max("last_seq").alias("last_seq"), F.max_by("last_ts", "last_seq").alias("last_ts"),
            F.sum("readings").alias("readings"))

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where("temperature IS NOT NULL").select(
            "sensor_id", F.window("ts", "5 seconds").start.alias("window_start"),
            F.col("temperature").alias("min_temperature"), F.col("temperature").alias("max_temperature"),
            F.col("seq").alias("last_seq"), F.col("ts").alias("last_ts"), F.lit(1).cast("bigint").alias("readings"))
        new = merged(rows).persist()
        touched = parts_of(new, part)
        old = table.rows(batch.sparkSession, before=batch_id, parts=touched)
        table.write(merged(new.unionByName(old)), part, batch_id, replaced=touched)
        new.unpersist()
    return step


def sensor_windows_stream(spark: SparkSession, folder: str, every: str = "1 second", max_files: int | None = None,
                          run_id: str | None = None) -> DataFrame:
    """Five-second temperature extremes of each sensor, one row for each window. A
    late reading corrects the row of its window."""
    folders = new_job(spark, "sensor_windows_stream", run_id)
    stream = stream_table(spark, folder, "sensor_readings", READINGS, max_files)
    catch_up(stream, folders, _merge_windows(folders), every)
    return _window_table(folders).rows(spark).select(
        "sensor_id", "window_start", F.expr("window_start + INTERVAL 5 SECONDS").alias("window_end"),
        "min_temperature", "max_temperature", "last_ts", "readings")


# ----------------------------------------------------------------- running extremes

def running_min_max_stream(spark: SparkSession, folder: str, width: str = "1 hour", max_files: int | None = None,
                           run_id: str | None = None) -> DataFrame:
    """For every reading, the lowest and highest temperature of its sensor so far.

    Readings are kept in spans of event time, with each sensor's extremes in each
    span. These tell what a span starts with, and which later spans a late reading
    changes; only those are written anew. A sensor's readings are never in one task,
    except for those of one span, so choose a shorter ``width`` for busier sensors.
    """
    folders = new_job(spark, "running_min_max_stream", run_id)
    table = PartTable(folders.output, f"{READINGS}, min_temperature double, max_temperature double", corrected=True)
    spans = PartTable(folders.stage("spans").output, "sensor_id string, span bigint, low double, high double", corrected=True)
    earlier = Window.partitionBy("sensor_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("sensor_id", "span").orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, 0)

    def at_start(extremes: DataFrame) -> DataFrame:
        return extremes.select("sensor_id", "span", F.min("low").over(earlier).alias("low"), F.max("high").over(earlier).alias("high"))

    def step(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = batch.where("temperature IS NOT NULL").withColumn("span", time_part("ts", width)).persist()
        touched = parts_of(new, F.col("span"))
        old = spans.rows(session, before=batch_id)
        added = new.select("sensor_id", "span", F.col("temperature").alias("low"), F.col("temperature").alias("high"))
        known = old.unionByName(added).groupBy("sensor_id", "span").agg(F.min("low").alias("low"), F.max("high").alias("high"))
        starts = at_start(known).persist()
        changed = {*touched, *parts_of(starts.subtract(at_start(old)), F.col("span"))}
        rows = table.rows(session, before=batch_id, parts=changed).withColumn("span", time_part("ts", width))
        rows = rows.select(new.columns).unionByName(new).join(starts, ["sensor_id", "span"]).select(
            "seq", "sensor_id", "ts", "temperature",
            F.least("low", F.min("temperature").over(so_far)).alias("min_temperature"),
            F.greatest("high", F.max("temperature").over(so_far)).alias("max_temperature"))
        table.write(rows, time_part("ts", width), batch_id, replaced=changed)
        spans.write(known.where(F.col("span").isin(touched)), F.col("span"), batch_id, replaced=touched)
        new.unpersist(), starts.unpersist()

    catch_up(stream_table(spark, folder, "sensor_readings", READINGS, max_files), folders, step)
    return table.rows(spark).drop("temperature")


# --------------------------------------------------------------------- live alerts

SENSOR_ALERTS_SQL = f"""
SELECT 'fire' AS kind, seq, sensor_id, ts AS alert_ts FROM ({FIRE_ALERT_SQL})
UNION ALL SELECT 'jump', seq, sensor_id, ts FROM ({JUMP_ALERT_SQL})
UNION ALL SELECT 'rising', armed_seq, sensor_id, alert_ts FROM ({RISING_TEMPERATURE_ALERT_SQL})
"""


class SensorAlerts:
    """One table of fire, jump and rising alerts, corrected by late rows.

    Readings and smoke levels are kept in spans of event time. What a sensor brings
    into a span is its last temperature before, and whether it has risen since its
    last fall (then a further rise gives no alert). A batch finds the spans for which
    rows, these facts or the smoke level have changed, and derives their alerts anew.
    """

    def __init__(self, folders: StreamFolders, width: str = "1 hour", jump: float = 10, hot: float = 100, hold: str = "1 second"):
        self.width, self.jump, self.hot, self.hold = width, jump, hot, duration_micros(hold)
        self.alerts = PartTable(folders.output, "kind string, seq bigint, sensor_id string, alert_ts timestamp", corrected=True)
        self.readings = PartTable(folders.stage("readings").output, READINGS)
        self.smoke = PartTable(folders.stage("smoke").output, "seq bigint, ts timestamp, level string")
        point = "struct<ts: timestamp, seq: bigint>"
        self.ends = PartTable(folders.stage("ends").output, "sensor_id string, span bigint, first struct<ts: timestamp, "
                              f"seq: bigint, temperature: double>, last double, rise {point}, fall {point}", corrected=True)

    def span(self) -> Column:
        return time_part("ts", self.width)

    def step(self, batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        self.readings.write(batch.where("level IS NULL AND temperature IS NOT NULL").drop("level"), self.span(), batch_id)
        self.smoke.write(batch.where("level IS NOT NULL").select("seq", "ts", "level"), self.span(), batch_id)
        new = self.readings.rows(session, since=batch_id)
        touched = set(self.readings.versions(session, since=batch_id))
        old = self.ends.rows(session, before=batch_id)
        ends = self.span_ends(self.readings.rows(session, parts=touched)).persist()
        known = old.where(~F.col("span").isin(list(touched))).unionByName(ends)
        starts = self.span_starts(known).persist()
        changed = touched | set(parts_of(starts.subtract(self.span_starts(old)), F.col("span")))
        # a fall right after the end of a span takes back an alert in it
        changed |= set(parts_of(new, time_part(F.timestamp_micros(F.unix_micros("ts") - self.hold), self.width)))
        filled = sorted(self.readings.versions(session))
        changed = {span for span in changed if span in filled} | self.under_new_smoke(session, batch_id, filled)
        found = self.moves(session, changed, starts).unionByName(self.fires(session, changed))
        self.alerts.write(found, F.col("span"), batch_id, replaced=changed)
        self.ends.write(ends, F.col("span"), batch_id, replaced=touched)
        ends.unpersist(), starts.unpersist()

    def under_new_smoke(self, session: SparkSession, batch_id: int, filled: list[int]) -> set[int]:
        """Spans from a new smoke level on, up to the next span with a level."""
        levels, out = sorted(self.smoke.versions(session)), set()
        for span in self.smoke.versions(session, since=batch_id):
            later = levels[bisect_right(levels, span):][:1] or filled[-1:]
            out |= set(filled[bisect_left(filled, span):bisect_right(filled, later[0])] if later else [])
        return out

    def span_ends(self, readings: DataFrame) -> DataFrame:
        """Of each sensor and span: its first reading, its last temperature, and where
        it last rose and fell from one reading to the next."""
        rows = readings.withColumn("span", self.span())
        before = F.lag("temperature").over(Window.partitionBy("sensor_id", "span").orderBy("ts", "seq"))
        point = F.struct("ts", "seq")
        return rows.withColumn("before", before).groupBy("sensor_id", "span").agg(
            F.min(F.struct("ts", "seq", "temperature")).alias("first"), F.max_by("temperature", point).alias("last"),
            F.max(F.when(F.col("temperature") > F.col("before"), point)).alias("rise"),
            F.max(F.when(F.col("temperature") < F.col("before"), point)).alias("fall"))

    def span_starts(self, ends: DataFrame) -> DataFrame:
        """Of each sensor and span: the last temperature before it, and whether the
        sensor has risen since its last fall before it."""
        order = Window.partitionBy("sensor_id").orderBy("span")
        point = F.struct("first.ts", "first.seq")
        # the step from the last reading of one span to the first of the next
        ends = ends.withColumn("before", F.lag("last").over(order))
        ends = ends.withColumns({
            "rise": F.coalesce("rise", F.when(F.col("first.temperature") > F.col("before"), point)),
            "fall": F.coalesce("fall", F.when(F.col("first.temperature") < F.col("before"), point))})
        earlier = order.rowsBetween(Window.unboundedPreceding, -1)
        rise, fall = F.max("rise").over(earlier), F.max("fall").over(earlier)
        return ends.select("sensor_id", "span", "before", F.coalesce(rise > fall, rise.isNotNull()).alias("risen"))

    def moves(self, session: SparkSession, spans: set[int], starts: DataFrame) -> DataFrame:
        """Jump and rising alerts of some spans."""
        rows = self.readings.rows(session, parts=spans | {s + 1 for s in spans}).withColumn("own", self.span())
        # readings right after a span are read along with it
        after = time_part(F.timestamp_micros(F.unix_micros("ts") - self.hold), self.width)
        rows = rows.withColumn("span", F.explode(F.array_distinct(F.array("own", after)))).where(F.col("span").isin(list(spans)))
        order = Window.partitionBy("sensor_id", "span").orderBy("ts", "seq")
        rows = rows.join(starts, ["sensor_id", "span"]).withColumn("before", F.coalesce(F.lag("temperature").over(order), "before"))
        point, up = F.struct("ts", "seq"), F.col("temperature") > F.col("before")
        rows = rows.withColumns({"rise": F.when(up, point), "fall": F.when(F.col("temperature") < F.col("before"), point)})
        earlier = order.rowsBetween(Window.unboundedPreceding, -1)
        later = order.rowsBetween(1, Window.unboundedFollowing)
        rise, fall = F.max("rise").over(earlier), F.max("fall").over(earlier)
        rows = rows.withColumns({
            "risen": F.when(fall.isNull(), F.col("risen") | rise.isNotNull()).otherwise(F.coalesce(rise > fall, F.lit(False))),
            "next_fall": F.min("fall").over(later)["ts"],
            "due": F.timestamp_micros(F.unix_micros("ts") + self.hold)})
        held = up & ~F.col("risen") & F.coalesce(F.col("next_fall") >= F.col("due"), F.lit(True))
        jumped = F.abs(F.col("temperature") - F.col("before")) > self.jump
        kinds = F.array(F.when(held, F.struct(F.lit("rising").alias("kind"), F.col("due").alias("alert_ts"))),
                        F.when(jumped, F.struct(F.lit("jump").alias("kind"), F.col("ts").alias("alert_ts"))))
        return (rows.where(F.col("own") == F.col("span")).withColumn("alert", F.explode(F.array_compact(kinds)))
                .select("alert.kind", "seq", "sensor_id", "alert.alert_ts", "span"))

    def fires(self, session: SparkSession, spans: set[int]) -> DataFrame:
        """Fire alerts of some spans: hot readings while the smoke level is HIGH."""
        levels = sorted(self.smoke.versions(session))
        # the level at the start of a span is that of the last span before with one
        needed = spans | {levels[i - 1] for span in spans if (i := bisect_left(levels, span))}
        hot = self.readings.rows(session, parts=spans).where(F.col("temperature") > self.hot)
        found = latest_state_join(hot, self.smoke.rows(session, parts=needed), "ts", "seq", "level", "LOW").where("level = 'HIGH'")
        return found.select(F.lit("fire").alias("kind"), "seq", "sensor_id", F.col("ts").alias("alert_ts"), self.span().alias("span"))


def _alert_inputs(spark: SparkSession, folder: str, max_files: int | None) -> DataFrame:
    readings = stream_table(spark, folder, "sensor_readings", READINGS, max_files)
    smoke = stream_table(spark, folder, "smoke_levels", "seq bigint, level string, ts timestamp", max_files)
    return readings.unionByName(smoke, allowMissingColumns=True)


def start_sensor_alerts(spark: SparkSession, folder: str, run_id: str, every: str = "10 seconds",
                        max_files: int | None = None) -> StreamingQuery:
    """Keep the alert table up to date until stopped."""
    folders = new_job(spark, "sensor_alerts_live", run_id)
    return start(_alert_inputs(spark, folder, max_files), folders, SensorAlerts(folders).step, processingTime=every)


def sensor_alerts_live(spark: SparkSession, folder: str, every: str = "1 second", max_files: int | None = None,
                       run_id: str | None = None) -> DataFrame:
    """All fire, jump and rising-temperature alerts in one table. A late reading or
    smoke level counts as if it had come in time, and takes back alerts it disproves."""
    folders = new_job(spark, "sensor_alerts_live", run_id)
    job = SensorAlerts(folders)
    catch_up(_alert_inputs(spark, folder, max_files), folders, job.step, every)
    return job.alerts.rows(spark)


# ------------------------------------------------------------------- topic readings

STORED_READINGS_SQL = f"SELECT DISTINCT sensor_id, ts, temperature FROM ({PARSE_TOPIC_READINGS_SQL})"


def store_readings_once(spark: SparkSession, folder: str, max_files: int | None = None,
                        run_id: str | None = None) -> DataFrame:
    """Every reading of the sensor topic once, however often and whenever it was
    delivered. Deliveries of one reading have the same sensor, time and temperature,
    so the readings stored for that hour tell whether it is known."""
    folders = new_job(spark, "store_readings_once", run_id)
    stored = PartTable(folders.output, "sensor_id string, ts timestamp, temperature double")
    rejects = _reject_table(folders)

    def step(batch: DataFrame, batch_id: int) -> None:
        _add_new(topic.parse_topic_readings(batch), ["sensor_id", "ts", "temperature"], stored, time_part("ts", "1 hour"), batch_id)
        _add_new(topic.topic_rejects(batch), ["partition", "offset"], rejects, F.floor(F.col("offset") / 1_000_000), batch_id)

    catch_up(stream_table(spark, folder, "topic_messages", MESSAGES, max_files), folders, step)
    return stored.rows(spark)


def _reject_table(folders: StreamFolders) -> PartTable:
    return PartTable(folders.stage("rejects").output, "partition int, offset bigint, value binary")


def stored_rejects(spark: SparkSession, run_id: str) -> DataFrame:
    """The malformed messages that ``store_readings_once`` has set aside."""
    return _reject_table(new_job(spark, "store_readings_once", run_id)).rows(spark)


def _add_new(rows: DataFrame, identity: list[str], table: PartTable, part, batch_id: int) -> None:
    """Add the rows whose identity the table lacks, each once."""
    columns = table.rows(rows.sparkSession, parts=[]).columns
    rows = rows.select(columns).dropDuplicates(identity).persist()
    known = table.rows(rows.sparkSession, before=batch_id, parts=parts_of(rows, part))
    table.write(rows.join(known, identity, "left_anti").select(columns), part, batch_id)
    rows.unpersist()


TOPIC_OFFSETS_SQL = """
SELECT partition, min("offset") AS lowest_offset, max("offset") AS highest_offset,
       count(DISTINCT "offset") AS messages,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
FROM topic_messages GROUP BY partition
"""

OFFSETS_IN_PART = 1_000_000


def topic_offsets_progress(spark: SparkSession, folder: str, max_files: int | None = 1,
                           run_id: str | None = None) -> DataFrame:
    """Which offsets of each topic partition a consumer has read, and how many it has
    missed in between. The consumer stops after its first micro-batch and resumes.

    Offsets are kept as unbroken ranges. A message that is read again falls into a
    range that is there already, so it counts once.
    """
    folders = new_job(spark, "topic_offsets_progress", run_id)
    table = PartTable(folders.output, "partition int, first bigint, last bigint", corrected=True)
    part = F.floor(F.col("first") / OFFSETS_IN_PART)
    order = Window.partitionBy("partition", part).orderBy("first", "last")

    def step(batch: DataFrame, batch_id: int) -> None:
        new = batch.select("partition", F.col("offset").alias("first"), F.col("offset").alias("last"))
        touched = parts_of(new, part)
        ranges = new.unionByName(table.rows(batch.sparkSession, before=batch_id, parts=touched))
        reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
        ranges = ranges.withColumn("gap", (F.col("first") > reached + 1).cast("int"))
        ranges = ranges.withColumn("run", F.coalesce(F.sum("gap").over(order.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)))
        merged = ranges.groupBy("partition", part.alias("block"), "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        table.write(merged.select("partition", "first", "last"), part, batch_id, replaced=touched)

    messages = stream_table(spark, folder, "topic_messages", MESSAGES, max_files)
    catch_up(messages, folders, step, one_batch=True)
    catch_up(messages, folders, step)
    return table.rows(spark).groupBy("partition").agg(
        F.min("first").alias("lowest_offset"), F.max("last").alias("highest_offset"),
        F.sum(F.col("last") - F.col("first") + 1).alias("messages")).withColumn(
        "missing", F.col("highest_offset") - F.col("lowest_offset") + 1 - F.col("messages"))


# ----------------------------------------------------------------------- follow-ups

def delayed_followup_stream(spark: SparkSession, folder: str, delay: str = "15 seconds", max_files: int | None = None,
                            run_id: str | None = None, finish: bool | None = None) -> DataFrame:
    """Acknowledge each reading at once, and follow up ``delay`` later, once for each
    sensor and instant.

    A follow-up is written by the batch whose readings reach its time. That of a late
    reading is due at once, unless it was written before. With ``finish`` (the default
    without a run id) all others are written too; more readings may still come.
    """
    folders = new_job(spark, "delayed_followup_stream", run_id)
    table = PartTable(folders.output, "kind string, seq bigint, sensor_id string, ts timestamp")
    clock = PartTable(folders.stage("clock").output, "ts timestamp", corrected=True)
    part, wait = time_part("ts", "1 hour"), duration_micros(delay)
    due = F.timestamp_micros(F.unix_micros("ts") + wait)

    def step(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        readings = batch.where(f"NOT {END_FLAG}").select(F.lit("ack").alias("kind"), "seq", "sensor_id", "ts")
        before = clock.rows(session, before=batch_id).agg(F.max("ts").alias("ts"))
        times = before.unionByName(batch.agg(F.max("ts").alias("ts"))).agg(F.max("ts").alias("ts")).persist()
        # times stay in microseconds, whatever the zone of the driver
        start, now = (t.select(F.unix_micros("ts")).first()[0] for t in (before, times))
        start = now if start is None else start
        first, last = ((t - wait) // HOUR for t in (start, now))
        waiting = table.rows(session, before=batch_id, parts=[p for p in table.versions(session) if first <= p <= last])
        waiting = waiting.where((F.col("kind") == "ack") & (F.unix_micros(due) > start))
        ready = waiting.unionByName(readings).where(F.unix_micros(due) <= now)
        timers = ready.select(F.lit("timer").alias("kind"), F.lit(None).cast("bigint").alias("seq"), "sensor_id", due.alias("ts")).distinct()
        written = table.rows(session, before=batch_id, parts=parts_of(timers, part)).where("kind = 'timer'")
        timers = timers.join(written, ["sensor_id", "ts"], "left_anti").select(readings.columns)
        table.write(readings.unionByName(timers), part, batch_id)
        clock.write(times, F.lit(0), batch_id, replaced=[0])
        times.unpersist()

    readings = stream_table(spark, folder, "sensor_readings", READINGS, max_files)
    stream = with_end_of_input(spark, readings, folders, "ts")
    catch_up(stream, folders, step)
    if folders.finishes(finish):
        finish_input(spark, folders, "ts", lambda: catch_up(stream, folders, step))
    return table.rows(spark)


# ----------------------------------------------------------------------- late lines

LATE_LINES_SQL = f"""
SELECT seq, key, ts, to_timestamp((epoch_us(ts) // 5000000) * 5) AS window_start,
       coalesce(epoch_us(ts) < before - 1000, false) AS late,
       coalesce((epoch_us(ts) // 5000000) * 5000000 + 5000000 - 1000 <= before - 1000, false) AS window_closed
FROM (SELECT *, max(epoch_us(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
      FROM ({VALID_KEYED_TIMES_SQL}))
"""


@dataclass
class LineTables:
    """All timed lines with their labels, the late ones, those whose window had closed,
    and the count of lines in each key's open windows."""
    lines: DataFrame
    late: DataFrame
    window_closed: DataFrame
    counts: DataFrame


def divert_late_lines(spark: SparkSession, folder: str, max_files: int | None = None, run_id: str | None = None) -> LineTables:
    """Count timed lines in five-second windows and write late ones to side outputs.

    The watermark before a line is the largest time of all earlier lines minus a
    millisecond. A line is late if it is behind it, and its window has closed if the
    window's last millisecond is. Lines are judged in the order of ``seq``, in which
    their files must arrive.
    """
    folders = new_job(spark, "late_lines_stream", run_id)
    schema = "seq bigint, key string, ts timestamp, window_start timestamp, late boolean, window_closed boolean"
    lines, late, closed = (PartTable(folders.stage(name).output, schema) for name in ("lines", "late", "window_closed"))
    counts = PartTable(folders.stage("counts").output, "key string, window_start timestamp, rows bigint", corrected=True)
    clock = PartTable(folders.stage("clock").output, "ts timestamp", corrected=True)
    part = time_part("window_start", "1 hour")

    def step(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before = clock.rows(session, before=batch_id)
        traced = trace_batch(parse_keyed_times(batch), before.agg(F.max(F.unix_micros("ts"))).first()[0])
        window, watermark = F.window("ts", "5 seconds"), F.unix_micros("prior_max") - 1000
        lines.write(traced.select(
            "seq", "key", "ts", window.start.alias("window_start"),
            F.coalesce(F.unix_micros("ts") < watermark, F.lit(False)).alias("late"),
            F.coalesce(F.unix_micros(window.end) - 1000 <= watermark, F.lit(False)).alias("window_closed")), part, batch_id)
        new = lines.rows(session, since=batch_id)
        late.write(new.where("late"), part, batch_id)
        closed.write(new.where("window_closed"), part, batch_id)
        touched = list(lines.versions(session, since=batch_id))
        added = new.where("NOT window_closed").select("key", "window_start", F.lit(1).cast("bigint").alias("rows"))
        total = added.unionByName(counts.rows(session, before=batch_id, parts=touched))
        counts.write(total.groupBy("key", "window_start").agg(F.sum("rows").alias("rows")), part, batch_id, replaced=touched)
        clock.write(before.unionByName(new.select("ts")).agg(F.max("ts").alias("ts")), F.lit(0), batch_id, replaced=[0])

    catch_up(stream_table(spark, folder, "timed_lines", "seq bigint, value string", max_files), folders, step)
    return LineTables(*(table.rows(spark) for table in (lines, late, closed, counts)))


def late_lines_stream(spark: SparkSession, folder: str, max_files: int | None = None, run_id: str | None = None) -> DataFrame:
    """All valid timed lines with their labels; see ``divert_late_lines``."""
    return divert_late_lines(spark, folder, max_files, run_id).lines
