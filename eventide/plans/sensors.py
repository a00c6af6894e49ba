"""Jobs over temperature sensor readings, smoke levels and gate controls.

``sensor_readings``: ``seq, sensor_id, ts, temperature`` (temperature may
be null).  ``smoke_levels``: ``seq, level, ts`` for the whole site.
``gate_controls``: ``sensor_id, duration_ms, ts``.  Sensor ids are exact
strings, malformed ones included, and rows are ordered by ``(ts, seq)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.functions.digits import digit_sum
from eventide.functions.rendering import utc_date, utc_text
from eventide.operators import alerts, joins, routing, running, windows
from eventide.sinks.files import write_routes, write_table
from eventide.sources.tables import read_table
from eventide.session import job_folder

KEY = ["sensor_id"]
COLD_BELOW = 30.0
HOT_ABOVE = 100.0
JUMP_LIMIT = 10.0
FIRE_ABOVE = 100.0

# SQL over the same tables that states what the queries below return; the
# tests compare each query with it.
RUNNING_MIN_MAX_SQL = """
SELECT seq, sensor_id, ts,
       min(temperature) OVER w AS min_temperature,
       max(temperature) OVER w AS max_temperature
FROM sensor_readings WHERE temperature IS NOT NULL
WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

RUNNING_SUM_SQL = """
SELECT seq, sensor_id, ts,
       sum(CAST(temperature AS DECIMAL(38, 2))) OVER w AS running_sum,
       count(*) OVER w AS readings
FROM sensor_readings WHERE temperature IS NOT NULL
WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

RUNNING_MAX_BY_SQL = """
WITH best AS (
  SELECT seq, sensor_id, ts,
         max({'v': temperature, 'nts': -epoch_us(ts), 'nseq': -seq}) OVER (
           PARTITION BY sensor_id ORDER BY ts, seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
  FROM sensor_readings WHERE temperature IS NOT NULL
)
SELECT seq, sensor_id, ts, -b.nseq AS max_seq, to_timestamp(0) + to_microseconds(-b.nts) AS max_ts,
       b.v AS max_temperature
FROM best
"""

WINDOW_MIN_LAST_SQL = """
SELECT sensor_id, to_timestamp((epoch_us(ts) // 5000000) * 5) AS window_start,
       to_timestamp((epoch_us(ts) // 5000000) * 5 + 5) AS window_end,
       min(temperature) AS min_temperature, arg_max(ts, seq) AS last_ts, count(*) AS readings
FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY ALL
"""

WINDOW_MAX_SQL = """
SELECT sensor_id, to_timestamp((epoch_us(ts) // 5000000) * 5) AS window_start,
       to_timestamp((epoch_us(ts) // 5000000) * 5 + 5) AS window_end,
       max(temperature) AS max_temperature
FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY ALL
"""

WINDOW_MAX_REPORT_SQL = """
SELECT sensor_id,
       strftime(make_timestamp((epoch_us(ts) // 5000000) * 5000000), '%Y/%m/%d %H:%M:%S') AS start_text,
       strftime(make_timestamp((epoch_us(ts) // 5000000) * 5000000 + 5000000), '%Y/%m/%d %H:%M:%S') AS end_text,
       max(temperature) AS max_temperature
FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY ALL
"""

SENSOR_DAILY_EXTREMES_SQL = """
SELECT sensor_id, CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day, count(*) AS readings,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM sensor_readings GROUP BY ALL
"""

SENSOR_HOURLY_ROLLUP_SQL = """
SELECT sensor_id, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, count(*) AS readings,
       count(temperature) AS temperatures, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, sum(CAST(temperature AS DECIMAL(28, 2))) AS temperature_sum
FROM sensor_readings GROUP BY ALL
"""

SENSOR_SESSIONS_SQL = """
WITH gaps AS (
  SELECT *, lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts, seq) AS prev_ts
  FROM sensor_readings
),
numbered AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR ts - prev_ts > INTERVAL 10 SECOND
                     THEN 1 ELSE 0 END)
              OVER (PARTITION BY sensor_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid
  FROM gaps
)
SELECT sensor_id, min(ts) AS session_start, max(ts) + INTERVAL 10 SECOND AS session_end,
       count(*) AS readings, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature
FROM numbered GROUP BY sensor_id, sid
"""

COUNT_WINDOW_TUMBLING_SQL = """
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts, seq) AS k
  FROM sensor_readings WHERE temperature IS NOT NULL
)
SELECT sensor_id, (k - 1) // 10 AS group_index, arg_min(seq, k) AS first_seq,
       arg_max(seq, k) AS last_seq, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature
FROM numbered GROUP BY ALL HAVING count(*) = 10
"""

COUNT_WINDOW_SLIDING_SQL = """
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts, seq) AS k
  FROM sensor_readings WHERE temperature IS NOT NULL
),
framed AS (
  SELECT sensor_id, k,
         count(*) OVER w AS readings, min(temperature) OVER w AS min_temperature,
         max(temperature) OVER w AS max_temperature
  FROM numbered
  WINDOW w AS (PARTITION BY sensor_id ORDER BY k ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
)
SELECT sensor_id, k AS end_number, readings, min_temperature, max_temperature
FROM framed WHERE k % 5 = 0
"""

WINDOW_ALL_SQL = """
SELECT to_timestamp((epoch_us(ts) // 60000000) * 60) AS window_start,
       to_timestamp((epoch_us(ts) // 60000000) * 60 + 60) AS window_end,
       count(*) AS readings, count(DISTINCT sensor_id) AS sensors,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM sensor_readings GROUP BY ALL
"""

ROUTE_TEMPERATURES_SQL = """
SELECT 'main' AS route, seq, sensor_id, ts, temperature FROM sensor_readings
UNION ALL
SELECT 'low', seq, sensor_id, ts, temperature FROM sensor_readings WHERE temperature < 30
UNION ALL
SELECT 'high', seq, sensor_id, ts, temperature FROM sensor_readings WHERE temperature > 100
"""

FILTER_DIGIT_SUM_SQL = """
WITH suffixed AS (
  SELECT *, CASE WHEN instr(sensor_id, '_') > 0
                 THEN substr(sensor_id, instr(sensor_id, '_') + 1) END AS suffix
  FROM sensor_readings
),
summed AS (
  SELECT seq, sensor_id, ts, temperature,
         CAST(list_sum(list_transform(string_split(suffix, ''), lambda c: ascii(c) - 48)) AS INTEGER)
           AS digit_sum
  FROM suffixed WHERE regexp_full_match(suffix, '[0-9]+')
)
SELECT * FROM summed WHERE digit_sum <= 5
"""

JUMP_ALERT_SQL = """
WITH prev AS (
  SELECT seq, sensor_id, ts,
         lag(temperature) OVER (PARTITION BY sensor_id ORDER BY ts, seq) AS previous_temperature,
         temperature
  FROM sensor_readings WHERE temperature IS NOT NULL
)
SELECT * FROM prev WHERE abs(temperature - previous_temperature) > 10
"""

RISING_TEMPERATURE_ALERT_SQL = """
WITH prev AS (
  SELECT seq, sensor_id, ts, temperature,
         lag(temperature) OVER (PARTITION BY sensor_id ORDER BY ts, seq) AS p
  FROM sensor_readings WHERE temperature IS NOT NULL
),
runs AS (
  SELECT *, sum(CASE WHEN temperature < p THEN 1 ELSE 0 END)
              OVER (PARTITION BY sensor_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS run
  FROM prev
),
per_run AS (
  SELECT sensor_id, run, min(ts) AS run_start,
         min({'t': ts, 's': seq}) FILTER (WHERE p IS NOT NULL AND temperature > p) AS arm
  FROM runs GROUP BY sensor_id, run
)
SELECT a.sensor_id, a.arm.t + INTERVAL 1 SECOND AS alert_ts, a.arm.s AS armed_seq
FROM per_run a LEFT JOIN per_run b ON a.sensor_id = b.sensor_id AND b.run = a.run + 1
WHERE a.arm IS NOT NULL
  AND (b.run_start IS NULL OR b.run_start >= a.arm.t + INTERVAL 1 SECOND)
"""

DELAYED_FOLLOWUP_SQL = """
SELECT 'ack' AS kind, seq, sensor_id, ts FROM sensor_readings
UNION ALL
SELECT DISTINCT 'timer' AS kind, CAST(NULL AS BIGINT) AS seq, sensor_id,
       ts + INTERVAL 15 SECOND AS ts
FROM sensor_readings
"""

FIRE_ALERT_SQL = """
WITH hot AS (
  SELECT * FROM sensor_readings WHERE temperature > 100
),
level_at AS (
  SELECT h.seq, h.sensor_id, h.ts, h.temperature,
         (SELECT s.level FROM smoke_levels s WHERE s.ts <= h.ts
          ORDER BY s.ts DESC, s.seq DESC LIMIT 1) AS level
  FROM hot h
)
SELECT seq, sensor_id, ts, temperature FROM level_at WHERE coalesce(level, 'LOW') = 'HIGH'
"""

GATED_READINGS_SQL = """
WITH good AS (
  SELECT * FROM gate_controls WHERE duration_ms > 0
),
events AS (
  SELECT sensor_id, ts AS t, 1 AS kind, true AS is_open FROM good
  UNION ALL
  SELECT sensor_id, ts + to_milliseconds(duration_ms) AS t, 0 AS kind, false AS is_open FROM good
),
state AS (
  SELECT r.seq, r.sensor_id, r.ts, r.temperature,
         (SELECT e.is_open FROM events e WHERE e.sensor_id = r.sensor_id AND e.t <= r.ts
          ORDER BY e.t DESC, e.kind DESC LIMIT 1) AS is_open
  FROM sensor_readings r
)
SELECT seq, sensor_id, ts, temperature FROM state WHERE coalesce(is_open, false)
"""


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_readings",
                      ["seq", "sensor_id", "ts", "temperature"])


def _valued(spark: SparkSession, folder: str) -> DataFrame:
    return _readings(spark, folder).where(F.col("temperature").isNotNull())


def running_min_max(spark: SparkSession, folder: str, target_rows: int = 1_000_000) -> DataFrame:
    """Per reading, the sensor's lowest and highest temperature so far."""
    out = running.running_aggregates(
        _valued(spark, folder), KEY, "ts",
        {"min_temperature": ("min", F.col("temperature")),
         "max_temperature": ("max", F.col("temperature"))},
        order=[F.col("ts"), F.col("seq")], target_rows=target_rows)
    return out.select("seq", "sensor_id", "ts", "min_temperature", "max_temperature")


def running_sum(spark: SparkSession, folder: str, target_rows: int = 1_000_000) -> DataFrame:
    """Per reading, the sensor's exact cumulative temperature (two decimal
    places, so independent of addition order) and how many were summed."""
    out = running.running_aggregates(
        _valued(spark, folder), KEY, "ts",
        {"running_sum": ("sum", F.col("temperature").cast("decimal(38,2)")),
         "readings": ("count", F.lit(1))},
        order=[F.col("ts"), F.col("seq")], target_rows=target_rows)
    return out.select("seq", "sensor_id", "ts",
                      F.col("running_sum").cast("decimal(38,2)").alias("running_sum"),
                      F.col("readings").cast("bigint").alias("readings"))


def running_max_by(spark: SparkSession, folder: str, target_rows: int = 1_000_000) -> DataFrame:
    """Per reading, the reading with the sensor's highest temperature so far
    (the earliest wins ties)."""
    out = running.running_max_by(_valued(spark, folder), KEY, "ts", "seq", "temperature",
                                 target_rows=target_rows)
    return out.select("seq", "sensor_id", "ts", "max_seq", "max_ts", "max_temperature")


def window_min_last(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and 5 s window: the lowest temperature with the time of the
    last reading to arrive (largest seq), and the reading count."""
    return windows.tumbling_agg(
        _valued(spark, folder), KEY, "ts", "5 seconds",
        {"min_temperature": ("min", "temperature"), "last_ts": ("max_by", ("ts", "seq")),
         "readings": ("count", None)})


def window_max(spark: SparkSession, folder: str) -> DataFrame:
    """Highest temperature per sensor and 5 s tumbling window."""
    return windows.tumbling_agg(_valued(spark, folder), KEY, "ts", "5 seconds",
                                {"max_temperature": ("max", "temperature")})


def window_max_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 s maximum with the bounds written ``yyyy/MM/dd HH:mm:ss`` (UTC)."""
    out = window_max(spark, folder)
    return out.select("sensor_id",
                      utc_text("window_start", "yyyy/MM/dd HH:mm:ss").alias("start_text"),
                      utc_text("window_end", "yyyy/MM/dd HH:mm:ss").alias("end_text"),
                      "max_temperature")


def sensor_daily_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and UTC day: readings, temperature extremes, first and last time."""
    rows = _readings(spark, folder).withColumn("day", utc_date("ts"))
    return rows.groupBy("sensor_id", "day").agg(
        F.count(F.lit(1)).alias("readings"), F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"))


def sensor_hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and UTC hour: readings, temperatures, their extremes and exact
    sum. The rollup is written to a table under the session's checkpoint folder,
    so dashboards read it and not the readings."""
    rollup = _readings(spark, folder).groupBy("sensor_id", F.date_trunc("hour", "ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.count("temperature").alias("temperatures"),
        F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature"),
        F.sum(F.col("temperature").cast("decimal(28,2)")).alias("temperature_sum"))
    path = job_folder(spark, "sensor_hourly_rollup")
    rollup.write.parquet(path)
    return spark.read.schema(rollup.schema).parquet(path)


def sensor_sessions(spark: SparkSession, folder: str, target_rows: int = 1_000_000) -> DataFrame:
    """Per-sensor reporting sessions split by more than 10 s of silence."""
    return windows.gap_sessions(
        _readings(spark, folder), KEY, "ts", "10 seconds",
        {"readings": ("count", None), "min_temperature": ("min", "temperature"),
         "max_temperature": ("max", "temperature")},
        order=[F.col("ts"), F.col("seq")], target_rows=target_rows)


def count_window_tumbling(spark: SparkSession, folder: str,
                          target_rows: int = 1_000_000) -> DataFrame:
    """Per sensor, extremes over each run of 10 consecutive readings."""
    out = running.count_window_tumbling(
        _valued(spark, folder), KEY, "ts", "seq", 10,
        {"min_temperature": (F.min, "temperature"), "max_temperature": (F.max, "temperature")},
        target_rows=target_rows)
    return out.select("sensor_id", "group_index", "first_seq", "last_seq",
                      "min_temperature", "max_temperature")


def count_window_sliding(spark: SparkSession, folder: str,
                         target_rows: int = 1_000_000) -> DataFrame:
    """Per sensor, at every fifth reading, extremes over its last 10 readings."""
    out = running.count_window_sliding(
        _valued(spark, folder), KEY, "ts", "seq", 10, 5,
        {"min_temperature": (F.min, "temperature"), "max_temperature": (F.max, "temperature")},
        target_rows=target_rows)
    return out.select("sensor_id", "end_number", "readings", "min_temperature",
                      "max_temperature")


def window_all(spark: SparkSession, folder: str) -> DataFrame:
    """Site-wide readings, distinct sensors and extremes per minute, no key."""
    return windows.window_all(
        _readings(spark, folder), "ts", "1 minute",
        {"readings": ("count", None), "sensors": ("count_distinct", "sensor_id"),
         "min_temperature": ("min", "temperature"), "max_temperature": ("max", "temperature")})


def route_temperatures(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading to route 'main'; copies below 30 to 'low' and above 100 to 'high'."""
    t = F.col("temperature")
    return routing.route(_readings(spark, folder),
                         {"main": None, "low": t < COLD_BELOW, "high": t > HOT_ABOVE})


def filter_digit_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of sensors whose number's digits add up to at most five."""
    summed = _readings(spark, folder).withColumn("digit_sum", digit_sum("sensor_id"))
    return summed.where(F.col("digit_sum") <= 5)


def malformed_sensor_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine of :func:`filter_digit_sum`: readings whose id has no
    '_' or a suffix that is not all ASCII digits."""
    return _readings(spark, folder).where(digit_sum("sensor_id").isNull())


def jump_alert(spark: SparkSession, folder: str, limit: float = JUMP_LIMIT,
               target_rows: int = 1_000_000) -> DataFrame:
    """Readings more than ``limit`` degrees away from the sensor's previous one."""
    out = alerts.jump_alert(_readings(spark, folder), KEY, "ts", "seq", "temperature", limit,
                            target_rows=target_rows)
    return out.select("seq", "sensor_id", "ts", "previous_temperature", "temperature")


def rising_temperature_alert(spark: SparkSession, folder: str,
                             target_rows: int = 1_000_000) -> DataFrame:
    """Alert when a sensor's temperature rose and did not fall for one second."""
    return alerts.rising_alert(_readings(spark, folder), KEY, "ts", "seq", "temperature",
                               "1 second", target_rows=target_rows)


def delayed_followup(spark: SparkSession, folder: str) -> DataFrame:
    """An 'ack' per reading and one 'timer' per sensor and instant 15 s later."""
    return alerts.delayed_followup(_readings(spark, folder), KEY, "ts", "seq", "15 seconds")


def fire_alert(spark: SparkSession, folder: str, target_rows: int = 1_000_000) -> DataFrame:
    """Readings above 100 degrees while the site's latest smoke level is HIGH."""
    hot = _readings(spark, folder).where(F.col("temperature") > F.lit(FIRE_ABOVE))
    smoke = read_table(spark, folder, "smoke_levels", ["seq", "level", "ts"])
    leveled = joins.latest_state_join(hot, smoke, "ts", "seq", "level", "LOW",
                                      target_rows=target_rows)
    return (leveled.where(F.col("level") == "HIGH")
            .select("seq", "sensor_id", "ts", "temperature"))


def gated_readings(spark: SparkSession, folder: str, target_rows: int = 1_000_000) -> DataFrame:
    """Readings made while a control row holds their sensor's gate open."""
    controls = read_table(spark, folder, "gate_controls", ["sensor_id", "duration_ms", "ts"])
    out = joins.timed_gate(_readings(spark, folder), controls, KEY, "ts", "duration_ms",
                           target_rows=target_rows)
    return out.select("seq", "sensor_id", "ts", "temperature")


def write_routes_job(spark: SparkSession, folder: str, out_path: str) -> None:
    """Store every route in its own folder (``route=main`` / ``low`` / ``high``)."""
    write_routes(route_temperatures(spark, folder), out_path)


def write_digit_filter(spark: SparkSession, folder: str, out_path: str,
                       quarantine_path: str) -> None:
    """Store the kept readings and quarantine those with malformed ids."""
    write_table(filter_digit_sum(spark, folder), out_path)
    write_table(malformed_sensor_ids(spark, folder), quarantine_path)
