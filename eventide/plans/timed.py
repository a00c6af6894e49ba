"""Jobs over socket lines ``<key> <epoch seconds>`` (``timed_lines``:
``seq, value``): typed keyed times, the watermark trace, late rows and
late windows, and event-time window counts under three late-data
policies (drop, divert, allow lateness)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.operators import lateness
from eventide.sinks.files import write_table
from eventide.sources.keyed_times import keyed_time_rejects, parse_keyed_times as _parse
from eventide.sources.tables import read_table

WINDOW = "5 seconds"
ALLOWED_LATENESS = "8 seconds"
DISORDER = "5 seconds"

# SQL over the same tables that states what the queries below return; the
# tests compare each query with it.
VALID_KEYED_TIMES_SQL = """
WITH split_lines AS (
  SELECT seq, value, string_split(value, ' ') AS f FROM timed_lines
)
SELECT seq, f[1] AS key, to_timestamp(TRY_CAST(f[2] AS BIGINT)) AS ts
FROM split_lines
WHERE len(f) >= 2 AND f[1] <> '' AND regexp_full_match(f[2], '-?[0-9]+')
  AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
"""


def _traced_sql(delay_ms: int) -> str:
    return f"""
WITH valid AS ({VALID_KEYED_TIMES_SQL}),
prior AS (
  SELECT *, max(epoch_us(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                                                         AND 1 PRECEDING) AS prior_us
  FROM valid
)
SELECT seq, key, ts, prior_us - {(delay_ms + 1) * 1000} AS wm_us FROM prior
"""


WATERMARK_TRACE_SQL = f"""
WITH traced AS ({_traced_sql(0)})
SELECT seq, key, ts, to_timestamp(0) + to_microseconds(wm_us) AS watermark,
       CASE WHEN epoch_us(ts) < wm_us THEN (wm_us - epoch_us(ts)) // 1000 ELSE 0 END
         AS lateness_ms
FROM traced
"""

SPLIT_LATE_ROWS_SQL = f"""
WITH traced AS ({_traced_sql(0)})
SELECT seq, key, ts, coalesce(epoch_us(ts) < wm_us, false) AS late FROM traced
"""


def _windowed_sql(delay_ms: int) -> str:
    return f"""
WITH traced AS ({_traced_sql(delay_ms)})
SELECT *, to_timestamp((epoch_us(ts) // 5000000) * 5) AS window_start,
       to_timestamp((epoch_us(ts) // 5000000) * 5 + 5) AS window_end,
       (epoch_us(ts) // 5000000) * 5000000 + 5000000 - 1000 AS last_us
FROM traced
"""


SPLIT_LATE_WINDOWS_SQL = f"""
WITH w AS ({_windowed_sql(0)})
SELECT seq, key, ts, window_start FROM w WHERE last_us <= wm_us
"""

DROP_LATE_WINDOWS_SQL = f"""
WITH w AS ({_windowed_sql(0)})
SELECT key, window_start, window_end, count(*) AS rows
FROM w WHERE wm_us IS NULL OR last_us > wm_us GROUP BY ALL
"""

TUMBLING_KEY_COUNT_SQL = f"""
WITH w AS ({_windowed_sql(5000)})
SELECT key, window_start, window_end, count(*) AS rows
FROM w WHERE wm_us IS NULL OR last_us > wm_us GROUP BY ALL
"""

ALLOWED_LATENESS_COUNTS_SQL = f"""
WITH w AS ({_windowed_sql(0)}),
classified AS (
  SELECT *, CASE WHEN wm_us IS NULL OR last_us > wm_us THEN 'on_time'
                 WHEN wm_us < last_us + 8000000 THEN 'absorbed'
                 ELSE 'dropped' END AS status
  FROM w
),
kept AS (
  SELECT *, count(*) OVER (PARTITION BY key, window_start ORDER BY seq
                           ROWS UNBOUNDED PRECEDING) AS r
  FROM classified WHERE status <> 'dropped'
)
SELECT key, window_start, window_end, count(*) AS rows, false AS is_update
FROM kept WHERE status = 'on_time' GROUP BY key, window_start, window_end
UNION ALL
SELECT key, window_start, window_end, r AS rows, r > 1 AS is_update
FROM kept WHERE status = 'absorbed'
"""


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "timed_lines", ["seq", "value"])


def parse_keyed_times(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines as ``seq, key, ts``."""
    return _parse(_lines(spark, folder))


def keyed_times_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid lines as ``seq, line``."""
    return keyed_time_rejects(_lines(spark, folder))


def _traced(spark: SparkSession, folder: str, delay: str = "0 seconds",
            target_rows: int = 1_000_000) -> DataFrame:
    return lateness.with_watermark_trace(parse_keyed_times(spark, folder), delay=delay,
                                         target_rows=target_rows)


def watermark_trace(spark: SparkSession, folder: str, delay: str = "0 seconds",
                    target_rows: int = 1_000_000) -> DataFrame:
    """Every keyed time with the watermark in force when it arrived and how
    many milliseconds it was behind it."""
    return _traced(spark, folder, delay, target_rows).select(
        "seq", "key", "ts", "watermark", "lateness_ms")


def split_late_rows(spark: SparkSession, folder: str, target_rows: int = 1_000_000) -> DataFrame:
    """Every keyed time labelled on time or late against the watermark."""
    return lateness.label_late(_traced(spark, folder, target_rows=target_rows)).select(
        "seq", "key", "ts", "late")


def split_late_windows(spark: SparkSession, folder: str,
                       target_rows: int = 1_000_000) -> DataFrame:
    """Rows diverted because their 5 s window had already closed."""
    return lateness.closed_window_rows(_traced(spark, folder, target_rows=target_rows),
                                       WINDOW).select("seq", "key", "ts", "window_start")


def drop_late_windows(spark: SparkSession, folder: str,
                      target_rows: int = 1_000_000) -> DataFrame:
    """Per-key 5 s counts, rows arriving after their window closed dropped."""
    return lateness.window_counts_dropping_late(
        _traced(spark, folder, target_rows=target_rows), "key", WINDOW)


def tumbling_key_count(spark: SparkSession, folder: str,
                       target_rows: int = 1_000_000) -> DataFrame:
    """Per-key 5 s counts tolerating 5 s of disorder."""
    return lateness.window_counts_dropping_late(
        _traced(spark, folder, DISORDER, target_rows), "key", WINDOW)


def allowed_lateness_counts(spark: SparkSession, folder: str,
                            target_rows: int = 1_000_000) -> DataFrame:
    """5 s counts kept open 8 s more, with an updated count per absorbed row."""
    return lateness.allowed_lateness_emissions(
        _traced(spark, folder, target_rows=target_rows), "key", WINDOW, ALLOWED_LATENESS,
        target_rows=target_rows)


def write_parsed_keyed_times(spark: SparkSession, folder: str, out_path: str,
                             quarantine_path: str) -> None:
    """Store the typed keyed times and quarantine invalid lines."""
    write_table(parse_keyed_times(spark, folder), out_path)
    write_table(keyed_times_quarantine(spark, folder), quarantine_path)


def write_late_split(spark: SparkSession, folder: str, on_time_path: str,
                     late_path: str) -> None:
    """Store on-time rows and divert late ones to a side output."""
    labelled = split_late_rows(spark, folder)
    write_table(labelled.where(~F.col("late")).drop("late"), on_time_path)
    write_table(labelled.where(F.col("late")).drop("late"), late_path)
