"""Comparing a Spark result with the same query stated in SQL."""

from __future__ import annotations

import collections
import datetime
import decimal
import os
import re

import duckdb
import numpy as np
import pandas as pd

TABLE_NAMES = [
    "behavior_log", "sensor_readings", "smoke_levels", "gate_controls", "text_lines",
    "timed_lines", "click_stream", "browse_stream", "login_events", "order_events",
    "topic_messages", "sensor_temps",
]


def sql_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        if re.search(rf"\b{name}\b", sql):
            path = os.path.join(folder, f"{name}.parquet")
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _plain(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return int(v.value // 1000)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return int((v - datetime.datetime(1970, 1, 1)) / datetime.timedelta(microseconds=1))
    if isinstance(v, datetime.date):
        return int((v - datetime.date(1970, 1, 1)).total_seconds() * 1_000_000)
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, (float, np.floating)):
        v = float(v)
        if v != v:
            return None
        return int(v) if v.is_integer() else round(v, 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (bytes, bytearray)):
        return v.hex()
    if isinstance(v, (str, int, bool)):
        return v
    return str(v)


def _rows(pdf: pd.DataFrame) -> collections.Counter:
    out = collections.Counter()
    for row in pdf.astype(object).itertuples(index=False):
        out[tuple(_plain(None if (isinstance(v, float) and v != v) or v is pd.NaT else v)
                  for v in row)] += 1
    return out


def assert_same_rows(spark_df, expected: pd.DataFrame, check_columns: bool = True):
    got = spark_df.toPandas()
    if check_columns:
        assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    expected = expected[list(got.columns)]
    g, e = _rows(got), _rows(expected)
    if g != e:
        missing = list((e - g).items())[:5]
        extra = list((g - e).items())[:5]
        raise AssertionError(f"rows differ ({sum(g.values())} vs {sum(e.values())}); "
                             f"missing {missing}; extra {extra}")


def assert_matches_sql(spark_df, folder: str, sql: str):
    assert_same_rows(spark_df, sql_result(folder, sql))
