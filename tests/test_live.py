"""Continuous jobs with exact tables give the batch result when rows are delivered
in any order, in several files, and with a stop in between."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.plans import events, live, sensors
from tests.helpers import assert_matches_sql


def deliver(spark, source, name, folder, files, total=4):
    """Put some of ``total`` files of a table into ``folder``. Rows are dealt out by a
    hash, so every file holds rows of all times."""
    rows = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
    dealt = rows.withColumn("file", F.pmod(F.xxhash64(*rows.columns), F.lit(total)))
    for n in files:
        dealt.where(F.col("file") == n).drop("file").coalesce(1).write.parquet(os.path.join(folder, name, f"{n}"))


CASES = [
    (live.click_browse_join_stream, events.CLICK_BROWSE_JOIN_SQL, ["click_stream", "browse_stream"]),
    (live.sensor_windows_stream, live.SENSOR_WINDOWS_SQL, ["sensor_readings"]),
    (live.running_min_max_stream, sensors.RUNNING_MIN_MAX_SQL, ["sensor_readings"]),
    (live.sensor_alerts_live, live.SENSOR_ALERTS_SQL, ["sensor_readings", "smoke_levels"]),
    (live.topic_offsets_progress, live.TOPIC_OFFSETS_SQL, ["topic_messages"]),
    (live.store_readings_once, live.STORED_READINGS_SQL, ["topic_messages"]),
]


@pytest.mark.parametrize("job,sql,tables", CASES, ids=lambda v: getattr(v, "__name__", None))
def test_any_order_and_a_restart(spark, odd, scratch_dir, job, sql, tables):
    run_id = os.path.basename(scratch_dir)
    # one input runs ahead of the other
    for i, name in enumerate(tables):
        deliver(spark, odd, name, scratch_dir, [3, 1] if i == 0 else [2])
    job(spark, scratch_dir, max_files=1, run_id=run_id)
    for i, name in enumerate(tables):
        deliver(spark, odd, name, scratch_dir, [0, 2] if i == 0 else [0, 3, 1])
    assert_matches_sql(job(spark, scratch_dir, max_files=2, run_id=run_id), odd, sql)


def test_followups_of_late_readings(spark, odd, scratch_dir):
    run_id = os.path.basename(scratch_dir)
    deliver(spark, odd, "sensor_readings", scratch_dir, [3, 1])
    first = live.delayed_followup_stream(spark, scratch_dir, max_files=1, run_id=run_id)
    # follow-ups of the last seconds wait for their time
    assert first.where("kind = 'timer'").agg(F.max("ts")).first()[0] <= first.where("kind = 'ack'").agg(F.max("ts")).first()[0]
    deliver(spark, odd, "sensor_readings", scratch_dir, [0])
    live.delayed_followup_stream(spark, scratch_dir, run_id=run_id, finish=True)
    deliver(spark, odd, "sensor_readings", scratch_dir, [2])
    assert_matches_sql(live.delayed_followup_stream(spark, scratch_dir, run_id=run_id), odd, sensors.DELAYED_FOLLOWUP_SQL)


def test_late_lines_and_their_side_outputs(spark, odd, scratch_dir):
    lines = spark.read.parquet(os.path.join(odd, "timed_lines.parquet"))
    lines = lines.withColumn("file", F.ntile(4).over(Window.orderBy("seq"))).persist()
    for n in (1, 2, 3, 4):
        lines.where(F.col("file") == n).drop("file").coalesce(1).write.parquet(os.path.join(scratch_dir, "timed_lines", str(n)))
        if n == 2:
            live.divert_late_lines(spark, scratch_dir, max_files=1, run_id=os.path.basename(scratch_dir))
    tables = live.divert_late_lines(spark, scratch_dir, max_files=1, run_id=os.path.basename(scratch_dir))
    assert_matches_sql(tables.lines, odd, live.LATE_LINES_SQL)
    assert_matches_sql(tables.late, odd, f"SELECT * FROM ({live.LATE_LINES_SQL}) WHERE late")
    assert_matches_sql(tables.window_closed, odd, f"SELECT * FROM ({live.LATE_LINES_SQL}) WHERE window_closed")
    assert_matches_sql(tables.counts, odd, "SELECT key, window_start, count(*) AS rows "
                       f"FROM ({live.LATE_LINES_SQL}) WHERE NOT window_closed GROUP BY ALL")
