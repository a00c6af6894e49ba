"""Small hand-built inputs with the answers worked out by reading the rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide.functions.digits import digit_sum
from eventide.functions.rendering import shortest_double_text
from eventide.functions.text import space_tokens
from eventide.operators import alerts, patterns, routing, running, windows


def ts(seconds):
    return dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)


def secs(value):
    return round((value - ts(0).replace(tzinfo=None)).total_seconds(), 3) \
        if value.tzinfo is None else round((value - ts(0)).total_seconds(), 3)


def test_tokens_edges(spark):
    df = spark.createDataFrame([("a  b ",), (" a",), ("",), ("  ",), ("x\ty",)], "v string")
    got = [r[0] for r in df.select(space_tokens("v")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["x\ty"]]


def test_digit_sums(spark):
    df = spark.createDataFrame([("sensor_14",), ("sensor_15",), ("sensor_",), ("sensor",),
                                ("SENSOR_12",), ("sensor_1x",)], "id string")
    got = [r[0] for r in df.select(digit_sum("id")).collect()]
    assert got == [5, 6, None, None, 3, None]


def test_shortest_double_text(spark):
    df = spark.createDataFrame([(65.3,), (100.0,), (-4.25,), (None,), (0.1 + 0.2,)], "t double")
    got = [r[0] for r in df.select(shortest_double_text("t")).collect()]
    assert got == ["65.3", "100.0", "-4.25", None, "0.30000000000000004"]


def test_routes(spark):
    df = spark.createDataFrame([(1, 29.9), (2, 30.0), (3, 100.0), (4, 100.1), (5, None)],
                               "seq long, temperature double")
    t = F.col("temperature")
    out = routing.route(df, {"main": None, "low": t < 30, "high": t > 100}).collect()
    by = {}
    for r in out:
        by.setdefault(r["route"], []).append(r["seq"])
    assert sorted(by["main"]) == [1, 2, 3, 4, 5] and by["low"] == [1] and by["high"] == [4]


def test_replicate_table(spark):
    df = spark.createDataFrame([("white",), ("black",), ("gray",)], "word string")
    out = [r[0] for r in routing.replicate(df, "word", {"white": 1, "gray": 2}).collect()]
    assert sorted(out) == ["gray", "gray", "white"]


def test_window_min_keeps_last_time_and_true_max(spark):
    df = spark.createDataFrame([(1, "s", ts(1), 7.0), (2, "s", ts(2), 3.0), (3, "s", ts(4), 9.0),
                                (4, "t", ts(1), -5.0), (5, "t", ts(2), -2.0)],
                               "seq long, sensor_id string, ts timestamp, temperature double")
    out = windows.tumbling_agg(df, ["sensor_id"], "ts", "5 seconds",
                               {"lo": ("min", "temperature"), "hi": ("max", "temperature"),
                                "last": ("max_by", ("ts", "seq"))}).collect()
    got = {r["sensor_id"]: (r["lo"], r["hi"], secs(r["last"])) for r in out}
    assert got["s"] == (3.0, 9.0, 4.0) and got["t"][1] == -2.0


def test_rising_alert_example(spark):
    pts = [(0, 10), (100, 11), (600, 11), (1200, 12), (2500, 13), (2600, 9), (2700, 10), (3000, 8)]
    df = spark.createDataFrame([(i, "s", ts(ms / 1000), float(v)) for i, (ms, v) in enumerate(pts)],
                               "seq long, sensor_id string, ts timestamp, temperature double")
    out = alerts.rising_alert(df, ["sensor_id"], "ts", "seq", "temperature", target_rows=2).collect()
    assert [(secs(r["alert_ts"]), r["armed_seq"]) for r in out] == [(1.1, 1)]


@pytest.mark.parametrize("events,matches", [
    ([("fail", 1), ("fail", 2), ("fail", 3), ("fail", 4)], 2),
    ([("fail", 1), ("fail", 2), ("success", 3), ("fail", 4)], 0),
    ([("fail", 0), ("fail", 1), ("fail", 5)], 0),
    ([("fail", 2), ("fail", 3), ("fail", 4)], 1),
])
def test_failed_login_sequences(spark, events, matches):
    # made-up login attempts for the test
    df = spark.createDataFrame([(i, "user_1", f"0.0.0.{i}", e, ts(t)) for i, (e, t) in enumerate(events)],
                               "seq long, user_id string, ip string, event_type string, ts timestamp")
    out = patterns.match_sequence(df, ["user_id"], "ts", "seq", [F.col("event_type") == "fail"] * 3,
                                  "5 seconds", ["ip"], target_rows=1)
    assert out.count() == matches


def test_count_windows(spark):
    df = spark.createDataFrame([(i, "s", ts(i), float(i)) for i in range(1, 24)],
                               "seq long, sensor_id string, ts timestamp, temperature double")
    tumbling = running.count_window_tumbling(df, ["sensor_id"], "ts", "seq", 10,
                                             {"lo": (F.min, "temperature")}, target_rows=3)
    assert sorted((r["group_index"], r["first_seq"], r["last_seq"]) for r in tumbling.collect()) == \
        [(0, 1, 10), (1, 11, 20)]
    sliding = running.count_window_sliding(df, ["sensor_id"], "ts", "seq", 10, 5,
                                           {"lo": (F.min, "temperature")}, target_rows=3)
    assert sorted((r["end_number"], r["readings"], r["lo"]) for r in sliding.collect()) == \
        [(5, 5, 1.0), (10, 10, 1.0), (15, 10, 6.0), (20, 10, 11.0)]


def test_stream_lines_and_event_time(spark, scratch_dir):
    import os
    from eventide.streaming.runner import stream_lines, with_event_time
    os.makedirs(os.path.join(scratch_dir, "in"))
    with open(os.path.join(scratch_dir, "in", "a.txt"), "w") as fh:
        fh.write("k 1\nk 2\n")
    lines = stream_lines(spark, os.path.join(scratch_dir, "in"))
    assert lines.isStreaming and lines.columns == ["value"]
    timed = with_event_time(lines.withColumn("s", F.split("value", " ").getItem(1).cast("long")),
                            F.timestamp_seconds("s"), "5 seconds")
    assert timed.isStreaming and "ts" in timed.columns
