import pytest
from pyspark.sql import functions as F

from eventide.operators import lateness
from eventide.plans import timed
from tests.helpers import assert_matches_sql

ORACLE_CASES = [
    (timed.parse_keyed_times, timed.VALID_KEYED_TIMES_SQL),
    (timed.watermark_trace, timed.WATERMARK_TRACE_SQL),
    (timed.split_late_rows, timed.SPLIT_LATE_ROWS_SQL),
    (timed.split_late_windows, timed.SPLIT_LATE_WINDOWS_SQL),
    (timed.drop_late_windows, timed.DROP_LATE_WINDOWS_SQL),
    (timed.tumbling_key_count, timed.TUMBLING_KEY_COUNT_SQL),
    (timed.allowed_lateness_counts, timed.ALLOWED_LATENESS_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(query(spark, folder), folder, sql)


@pytest.mark.parametrize("query,sql", ORACLE_CASES[1:], ids=[c[0].__name__ for c in ORACLE_CASES[1:]])
def test_small_buckets(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001, target_rows=5), sf001, sql)


@pytest.fixture()
def example(spark):
    # arrival order 1 2 6 3 7 5 13 4 seconds, one key
    times = [1, 2, 6, 3, 7, 5, 13, 4]
    rows = [(i, "k", t) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "seq long, key string, s long")
    return df.select("seq", "key", F.timestamp_seconds("s").alias("ts"))


def test_example_watermarks(example):
    traced = lateness.with_watermark_trace(example, target_rows=2).orderBy("seq").collect()
    wms = [None if r["watermark"] is None else
           int(r["watermark"].timestamp() * 1000) for r in traced]
    assert wms == [None, 999, 1999, 5999, 5999, 6999, 6999, 12999]


def test_example_late_rows(example):
    out = lateness.label_late(lateness.with_watermark_trace(example)).where("late")
    assert sorted(int(r["ts"].timestamp()) for r in out.collect()) == [3, 4, 5]


def test_example_windows(example):
    traced = lateness.with_watermark_trace(example)
    diverted = lateness.closed_window_rows(traced, "5 seconds").collect()
    assert sorted(int(r["ts"].timestamp()) for r in diverted) == [3, 4]
    counts = lateness.window_counts_dropping_late(traced, "key", "5 seconds").collect()
    assert sorted((int(r["window_start"].timestamp()), r["rows"]) for r in counts) == \
        [(0, 2), (5, 3), (10, 1)]


def test_example_allowed_lateness(example):
    traced = lateness.with_watermark_trace(example)
    out = lateness.allowed_lateness_emissions(traced, "key", "5 seconds", "8 seconds").collect()
    got = sorted((int(r["window_start"].timestamp()), r["rows"], r["is_update"]) for r in out)
    assert got == [(0, 2, False), (0, 3, True), (5, 3, False), (10, 1, False)]
