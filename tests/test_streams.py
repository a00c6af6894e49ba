"""Stream jobs give the batch answer whatever the micro-batches, and
resume from their checkpoint after a stop."""

import datetime
import os
import shutil

import pytest
from pyspark.sql import Window, functions as F

from eventide.plans import events, sensors, streams, text, timed
from tests.helpers import assert_matches_sql, sql_result


def split_table(spark, src_folder, name, dest_folder, parts, order="seq"):
    """Copy a table into ``parts`` files by ranges of arrival order."""
    df = spark.read.parquet(os.path.join(src_folder, f"{name}.parquet"))
    with_part = df.withColumn("_p", F.ntile(parts).over(Window.orderBy(order)))
    for p in range(1, parts + 1):
        (with_part.where(F.col("_p") == p).drop("_p").coalesce(1)
         .write.parquet(os.path.join(dest_folder, name, f"part-{p:03d}")))


@pytest.mark.parametrize("job,sql,tables", [
    (streams.rising_alert_stream, sensors.RISING_TEMPERATURE_ALERT_SQL, ["sensor_readings"]),
    (streams.fire_alert_stream, sensors.FIRE_ALERT_SQL, ["sensor_readings", "smoke_levels"]),
    (streams.failed_login_stream, events.FAILED_LOGIN_SEQUENCE_SQL, ["login_events"]),
    (streams.hot_items_stream, streams.HOT_ITEMS_STREAM_SQL, ["behavior_log"]),
    (streams.allowed_lateness_stream, timed.ALLOWED_LATENESS_COUNTS_SQL, ["timed_lines"]),
    (streams.tumbling_key_count_stream, timed.TUMBLING_KEY_COUNT_SQL, ["timed_lines"]),
], ids=lambda v: getattr(v, "__name__", None))
def test_split_into_micro_batches(spark, sf001, scratch_dir, job, sql, tables):
    for t in tables:
        split_table(spark, sf001, t, scratch_dir, 3)
    out = job(spark, scratch_dir, max_files=1)
    assert_matches_sql(out, sf001, sql)


def test_gated_and_unpaid_match(spark, sf001):
    assert_matches_sql(streams.gated_readings_stream(spark, sf001), sf001, sensors.GATED_READINGS_SQL)
    assert_matches_sql(streams.unpaid_orders_stream(spark, sf001), sf001, events.UNPAID_ORDERS_SQL)


def test_extremes(spark, sf001):
    assert_matches_sql(streams.sensor_extremes_stream(spark, sf001), sf001,
                       streams.SENSOR_EXTREMES_SQL)


def test_word_count_resumes_after_stop(spark, sf001, scratch_dir):
    lines = spark.read.parquet(os.path.join(sf001, "text_lines.parquet"))
    for part in range(4):
        lines.where(F.col("seq") % 4 == part).select("value").write.text(os.path.join(scratch_dir, str(part)))
        if part in (1, 2):
            streams.word_count_stream(spark, scratch_dir, max_files=3, run_id=os.path.basename(scratch_dir))
    out = streams.word_count_stream(spark, scratch_dir, run_id=os.path.basename(scratch_dir))
    assert_matches_sql(out, sf001, text.WORD_COUNT_SQL)


def test_views_resume_after_stop(spark, sf001, scratch_dir):
    split_table(spark, sf001, "behavior_log", scratch_dir, 4)
    staged = os.path.join(scratch_dir, "staged")
    os.makedirs(os.path.join(staged, "behavior_log"))
    parts = sorted(os.listdir(os.path.join(scratch_dir, "behavior_log")))
    for p in parts[:2]:
        shutil.copytree(os.path.join(scratch_dir, "behavior_log", p),
                        os.path.join(staged, "behavior_log", p))
    streams.page_views_stream(spark, staged, run_id="resume", finish=False)
    for p in parts[2:]:
        shutil.copytree(os.path.join(scratch_dir, "behavior_log", p),
                        os.path.join(staged, "behavior_log", p))
    out = streams.page_views_stream(spark, staged, run_id="resume", finish=True)
    assert_matches_sql(out, sf001, streams.PAGE_VIEWS_STREAM_SQL)
    # all windows are closed now, so more input is refused before any of it is read
    with pytest.raises(RuntimeError):
        streams.page_views_stream(spark, staged, run_id="resume")


@pytest.mark.parametrize("job", [streams.unique_visitors_stream, streams.hot_items_stream,
                                 streams.tumbling_key_count_stream, streams.allowed_lateness_stream], ids=lambda j: j.__name__)
def test_finished_jobs_refuse_input(spark, scratch_dir, job):
    """The rows are made up for the test."""
    run_id = os.path.basename(scratch_dir)
    for name, row in (("behavior_log", (1, "u1,i1,c1,pv,1772409600")), ("timed_lines", (1, "dev_1 1772409600"))):
        column = "line" if name == "behavior_log" else "value"
        spark.createDataFrame([row], f"seq bigint, {column} string").write.parquet(os.path.join(scratch_dir, name, "0"))
    assert job(spark, scratch_dir, run_id=run_id, finish=True).count() >= 1
    with pytest.raises(RuntimeError):
        job(spark, scratch_dir, run_id=run_id)


def test_inputs_at_different_pace_and_restart(spark, scratch_dir):
    """Controls arrive in one file and readings in four, the last two after a
    stop. All rows here are made up for the test."""
    def stage(name, part, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(scratch_dir, name, f"part_{part}"))

    start = datetime.datetime(2026, 3, 2)
    at = lambda minutes: start + datetime.timedelta(minutes=minutes)
    stage("gate_controls", 0, [("s1", 1_800_000, at(60 * h)) for h in range(4)], streams.GATE_SCHEMA)
    readings = [[(60 * h + m, "s1", at(60 * h + m), 20.0) for m in range(1, 60)] for h in range(4)]
    for hour in (0, 1):
        stage("sensor_readings", hour, readings[hour], "seq bigint, sensor_id string, ts timestamp, temperature double")
    streams.gated_readings_stream(spark, scratch_dir, max_files=1, run_id=scratch_dir[-8:])
    for hour in (2, 3):
        stage("sensor_readings", hour, readings[hour], "seq bigint, sensor_id string, ts timestamp, temperature double")
    out = streams.gated_readings_stream(spark, scratch_dir, max_files=1, run_id=scratch_dir[-8:], finish=True)
    assert sorted(r.seq for r in out.collect()) == [60 * h + m for h in range(4) for m in range(1, 30)]
    with pytest.raises(RuntimeError):
        streams.gated_readings_stream(spark, scratch_dir, run_id=scratch_dir[-8:])
