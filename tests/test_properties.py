"""Random small inputs against row-by-row models of the rules."""

import datetime as dt

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from eventide.operators import alerts, scan

BASE = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 40), st.integers(-5, 5)),
    min_size=1, max_size=40)


def frame(spark, rows):
    data = [(i, k, BASE + dt.timedelta(seconds=t), float(v)) for i, (k, t, v) in enumerate(rows)]
    return spark.createDataFrame(data, "seq long, k string, ts timestamp, v double")


@SETTINGS
@given(rows=rows_strategy, width=st.integers(1, 30))
def test_running_scan_equals_sequential(spark, rows, width):
    df = frame(spark, rows)
    bucket = scan.time_bucket("ts", width * 1_000_000)
    out = scan.running(df, ["k"], [F.col("ts"), F.col("seq")], bucket,
                       {"total": ("sum", F.col("v")), "lo": ("min", F.col("v")),
                        "n": ("count", F.lit(1))}, exclusive=False).collect()
    got = {r["seq"]: (r["total"], r["lo"], r["n"]) for r in out}
    ordered = sorted(range(len(rows)), key=lambda i: (rows[i][0], rows[i][1], i))
    state = {}
    for i in ordered:
        k, _, v = rows[i]
        total, lo, n = state.get(k, (0.0, None, 0))
        state[k] = (total + v, v if lo is None else min(lo, v), n + 1)
        assert got[i] == state[k]


def rising_model(rows, hold):
    alerts_out = []
    by_key = {}
    for i, (k, t, v) in enumerate(rows):
        by_key.setdefault(k, []).append((t, i, v))
    for k, items in by_key.items():
        prev, deadline, armed, fired = None, None, None, False
        for t, i, v in sorted(items):
            if deadline is not None and not fired and deadline <= t:
                alerts_out.append((k, deadline, armed))
                fired = True
            if prev is not None and v > prev and deadline is None:
                deadline, armed, fired = t + hold, i, False
            elif prev is not None and v < prev:
                deadline, armed, fired = None, None, False
            prev = v
        if deadline is not None and not fired:
            alerts_out.append((k, deadline, armed))
    return sorted(alerts_out)


@SETTINGS
@given(rows=rows_strategy, width=st.integers(1, 30))
def test_rising_alert_equals_model(spark, rows, width):
    df = frame(spark, rows).withColumnRenamed("k", "sensor_id")
    out = alerts.rising_alert(df, ["sensor_id"], "ts", "seq", "v", "3 seconds",
                              bucket=scan.time_bucket("ts", width * 1_000_000)).collect()
    got = sorted((r["sensor_id"], int((r["alert_ts"].replace(tzinfo=dt.timezone.utc) - BASE)
                                      .total_seconds()) if r["alert_ts"].tzinfo is None else
                  int((r["alert_ts"] - BASE).total_seconds()), r["armed_seq"]) for r in out)
    assert got == rising_model(rows, 3)


def gate_model(controls, readings):
    passed = []
    for i, (k, t, _) in enumerate(readings):
        events = []
        for ck, ct, d in controls:
            if ck == k and d is not None and d > 0:
                events.append((ct, 1, True))
                events.append((ct + d, 0, False))
        before = [e for e in events if e[0] <= t]
        if before and max(before)[2]:
            passed.append(i)
    return sorted(passed)


@SETTINGS
@given(events=st.lists(st.tuples(st.sampled_from(["u1", "u2"]), st.integers(0, 30),
                                 st.sampled_from(["fail", "success"])), min_size=1, max_size=30),
       width=st.integers(1, 20))
def test_sequence_matches_equal_model(spark, events, width):
    from eventide.operators import patterns
    df = spark.createDataFrame([(i, u, e, BASE + dt.timedelta(seconds=t))
                                for i, (u, t, e) in enumerate(events)],
                               "seq long, user_id string, event_type string, ts timestamp")
    out = patterns.match_sequence(df, ["user_id"], "ts", "seq", [F.col("event_type") == "fail"] * 3,
                                  "5 seconds", ["event_type"], target_rows=width)
    got = sorted(r["seq_1"] for r in out.collect())
    expected = []
    for user in {u for u, _, _ in events}:
        rows = sorted((t, i, e) for i, (u, t, e) in enumerate(events) if u == user)
        for j in range(len(rows) - 2):
            trio = rows[j:j + 3]
            if all(r[2] == "fail" for r in trio) and trio[2][0] - trio[0][0] < 5:
                expected.append(trio[0][1])
    assert got == sorted(expected)
