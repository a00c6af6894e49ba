"""Jobs that plug caller logic into the operators, over the shared tables.

Each shows one extension point with a small, realistic piece of logic:
a vectorised conversion and id check, a Python tokenizer, an associative
reduce of running extremes, an averaging accumulator, a per-window median,
a per-sensor silence watch with timers, and the control gate written as a
two-input handler.
"""

from __future__ import annotations

from statistics import median

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.operators import user_functions as uf
from eventide.operators.windows import duration_micros
from eventide.plans.streams import GATE_SCHEMA, SENSOR_SCHEMA, _stream
from eventide.sources.tables import read_table
from eventide.streaming.replay import Fold, Gate
from eventide.streaming.runner import new_job

# SQL over the same tables that states what the deterministic jobs below
# return; the tests compare each job with it.
WINDOW_AVERAGE_SQL = """
SELECT sensor_id, to_timestamp((epoch_us(ts) // 5000000) * 5) AS window_start,
       to_timestamp((epoch_us(ts) // 5000000) * 5 + 5) AS window_end,
       avg(temperature) AS result
FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY ALL
"""

WINDOW_MEDIAN_SQL = """
SELECT sensor_id, to_timestamp((epoch_us(ts) // 5000000) * 5) AS window_start,
       to_timestamp((epoch_us(ts) // 5000000) * 5 + 5) AS window_end,
       median(temperature) AS median_temperature, count(*) AS readings
FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY ALL
"""

SILENCE = "60 seconds"


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_readings", ["seq", "sensor_id", "ts", "temperature"])


def _fahrenheit(celsius: pd.Series) -> pd.Series:
    return celsius * 9.0 / 5.0 + 32.0


def _well_formed(ids: pd.Series) -> pd.Series:
    return ids.str.fullmatch(r"sensor_[0-9]+").fillna(False)


def map_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of well-formed sensor ids with the temperature also in
    Fahrenheit, both computed by vectorised Python functions."""
    to_f = uf.map_rows(_fahrenheit, "double")
    ok = uf.map_rows(_well_formed, "boolean")
    return (_readings(spark, folder).where(ok(F.col("sensor_id")))
            .withColumn("fahrenheit", to_f(F.col("temperature"))))


def _python_tokens(pdf: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for seq, value in zip(pdf["seq"], pdf["value"]):
        if value == "":
            words = [""]
        elif value.rstrip(" ") == "":
            words = []
        else:
            words = value.rstrip(" ").split(" ")
        rows.extend((seq, i, w) for i, w in enumerate(words))
    return pd.DataFrame(rows, columns=["seq", "position", "word"])


def flat_map_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Text lines split into tokens by a Python function, one row per token."""
    lines = read_table(spark, folder, "text_lines", ["seq", "value"])
    return uf.flat_map_rows(lines, _python_tokens, "seq bigint, position int, word string")


def _extremes(acc: tuple, row: tuple) -> tuple:
    return (min(acc[0], row[0]), max(acc[1], row[1]))


def keyed_reduce(spark: SparkSession, folder: str, target_rows: int = 1_000_000) -> DataFrame:
    """Per reading, the sensor's (lowest, highest) temperature so far from
    an associative Python reduce."""
    rows = (_readings(spark, folder).where(F.col("temperature").isNotNull())
            .withColumn("lo", F.col("temperature")).withColumn("hi", F.col("temperature")))
    out = uf.keyed_reduce(rows, ["sensor_id"], "ts", "seq", ["lo", "hi"], _extremes,
                          "min_temperature double, max_temperature double", target_rows)
    return out.select("seq", "sensor_id", "ts", "min_temperature", "max_temperature")


def window_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Average temperature per sensor and 5 s window from a (sum, count)
    accumulator with create, add, merge and result."""
    return uf.window_aggregate(
        _readings(spark, folder).where(F.col("temperature").isNotNull()), ["sensor_id"], "ts",
        "5 seconds", create=lambda: (0.0, 0), add=lambda acc, row: (acc[0] + row[0], acc[1] + 1),
        merge=lambda a, b: (a[0] + b[0], a[1] + b[1]), result=lambda acc: acc[0] / acc[1],
        value_cols=["temperature"], result_type="double")


def _median(key, start, end, rows: pd.DataFrame) -> list[tuple]:
    values = [t for t in rows["temperature"].to_numpy().tolist() if t == t]
    return [(key[0], start, end, median(values) if values else None, len(rows))]


def window_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Median temperature of each sensor's 5 s window, from all its rows."""
    return uf.window_apply(
        _readings(spark, folder).where(F.col("temperature").isNotNull()), ["sensor_id"], "ts",
        "5 seconds", _median,
        "sensor_id string, window_start timestamp, window_end timestamp, "
        "median_temperature double, readings bigint")


class SilenceWatch(Fold):
    """Alert when a sensor has sent nothing for ``silence`` after a reading:
    each reading schedules a check; a check finding no newer reading fires."""
    columns = ("sensor_id", "last_ts", "alert_ts")
    time_columns = ("last_ts", "alert_ts")
    CHECK, READING = 0, 1

    def __init__(self, silence_us: int):
        self.silence_us = silence_us

    def on_event(self, key, state, event, emit, schedule):
        if event["_kind"] == self.READING:
            state["last"] = event["_ts"]
            schedule(event["_ts"] + self.silence_us, self.CHECK, {})
        elif (state.get("last") is not None and state["last"] + self.silence_us == event["_ts"]
              and state.get("alerted") != event["_ts"]):
            state["alerted"] = event["_ts"]
            emit((key, state["last"], event["_ts"]))


def keyed_process(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Sensors silent for 60 s after a reading, found by a per-sensor
    handler with state and event-time timers."""
    rows = (_stream(spark, folder, "sensor_readings", SENSOR_SCHEMA, None)
            .withColumn("kind", F.lit(SilenceWatch.READING)))
    return uf.keyed_process(spark, rows, new_job(spark, "keyed_process", run_id), ["sensor_id"],
                            SilenceWatch(duration_micros(SILENCE)), ["temperature"],
                            "sensor_id string, last_ts timestamp, alert_ts timestamp")


def co_process(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """The control gate as one handler over two inputs, readings and gate
    controls, sharing per-sensor state and close timers."""
    readings = (_stream(spark, folder, "sensor_readings", SENSOR_SCHEMA, None)
                .withColumn("kind", F.lit(Gate.READING)))
    controls = (_stream(spark, folder, "gate_controls", GATE_SCHEMA, None)
                .where(F.col("duration_ms") > 0)
                .withColumn("kind", F.lit(Gate.OPEN))
                .withColumn("seq", F.lit(None).cast("bigint")))
    return uf.co_process(spark, readings, controls, new_job(spark, "co_process", run_id),
                         ["sensor_id"], Gate(), ["temperature", "duration_ms"],
                         "seq long, sensor_id string, ts timestamp, temperature double")


def with_processing_time(spark: SparkSession, folder: str) -> DataFrame:
    """Readings stamped with the wall-clock time they are processed at and
    the 5 s processing-time window that time falls in."""
    stamped = uf.with_processing_time(_readings(spark, folder))
    win = F.window("processing_ts", "5 seconds")
    return stamped.withColumn("processing_window_start", win.start)
