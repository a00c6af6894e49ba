import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventide.operators import user_functions as uf
from eventide.plans import custom, sensors, text
from tests.helpers import assert_matches_sql, assert_same_rows, sql_result


def test_flat_map_equals_tokenize(spark, odd):
    assert_matches_sql(custom.flat_map_rows(spark, odd), odd, text.TOKENS_SQL)


def test_keyed_reduce_equals_running_extremes(spark, sf001):
    assert_matches_sql(custom.keyed_reduce(spark, sf001, target_rows=50), sf001,
                       sensors.RUNNING_MIN_MAX_SQL)


def test_window_aggregate_average(spark, sf001):
    assert_matches_sql(custom.window_aggregate(spark, sf001), sf001, custom.WINDOW_AVERAGE_SQL)


def test_window_apply_median(spark, sf001):
    assert_matches_sql(custom.window_apply(spark, sf001), sf001, custom.WINDOW_MEDIAN_SQL)


@pytest.fixture()
def small_batches(spark):
    """Python gets four rows at a time."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, 4)
    yield
    spark.conf.set(setting, before)


def _minutes(spark):
    """Ten values a minute for each of two keys, one of them null."""
    return spark.range(180).select(
        F.when(F.col("id") % 2 == 0, "a").alias("k"), F.col("id").alias("v"),
        F.timestamp_seconds(F.floor(F.col("id") / 2) * 6 + 6).alias("ts"))


def _totals(spark):
    return _minutes(spark).groupBy("k", F.window("ts", "1 minute").start.alias("start")).agg(
        F.sum("v").alias("total"), F.count("*").alias("n")).toPandas()


def _python_calls_by_group(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("FlatMapGroupsIn")


def test_window_aggregate_finishes_many_windows_in_a_call(spark, small_batches):
    out = uf.window_aggregate(_minutes(spark), ["k"], "ts", "1 minute", lambda: 0, lambda acc, row: acc + row[0],
                              lambda a, b: a + b, lambda acc: acc, ["v"], "bigint", max_groups_in_memory=2)
    assert _python_calls_by_group(out) == 0
    assert_same_rows(out.select("k", F.col("window_start").alias("start"), F.col("result").alias("total")),
                     _totals(spark).drop(columns="n"))


def test_window_apply_cuts_many_windows_from_a_batch(spark, small_batches):
    def frame(key, start, end, rows):
        assert rows["ts"].is_monotonic_increasing and list(rows.index) == list(range(len(rows)))
        return pd.DataFrame({"n": [len(rows)], "total": [rows["v"].sum()], "start": [start], "k": [key[0]]})

    def tuples(key, start, end, rows):
        return [(key[0], start, rows["v"].sum(), len(rows))]

    for fn in (frame, tuples):
        out = uf.window_apply(_minutes(spark), ["k"], "ts", "1 minute", fn,
                              "k string, start timestamp, total bigint, n bigint")
        assert _python_calls_by_group(out) == 0
        assert_same_rows(out, _totals(spark))


def test_co_process_equals_gate(spark, sf001):
    assert_matches_sql(custom.co_process(spark, sf001), sf001, sensors.GATED_READINGS_SQL)


def test_map_rows(spark, odd):
    out = custom.map_rows(spark, odd).toPandas()
    assert out["sensor_id"].str.fullmatch(r"sensor_[0-9]+").all()
    both = out.dropna(subset=["temperature"])
    assert ((both.fahrenheit - (both.temperature * 1.8 + 32)).abs() < 1e-9).all()


def test_keyed_process_silence_matches_brute_force(spark, sf001):
    got = custom.keyed_process(spark, sf001).toPandas()
    readings = sql_result(sf001, "SELECT sensor_id, epoch_us(ts) AS t FROM sensor_readings")
    expected = []
    for sensor, grp in readings.groupby("sensor_id"):
        times = sorted(set(grp.t))
        for i, t in enumerate(times):
            nxt = times[i + 1] if i + 1 < len(times) else None
            if nxt is None or nxt >= t + 60_000_000:
                expected.append((sensor, t, t + 60_000_000))
    got_rows = sorted(zip(got.sensor_id, got.last_ts.astype("datetime64[us]").astype("int64"),
                          got.alert_ts.astype("datetime64[us]").astype("int64")))
    assert got_rows == sorted(expected)


def test_processing_time_is_wall_clock(spark, sf001):
    out = custom.with_processing_time(spark, sf001).select("processing_ts").distinct().collect()
    assert len(out) >= 1 and out[0][0].year >= 2024
