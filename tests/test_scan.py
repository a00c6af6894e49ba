"""How running values are cut into buckets and shuffled. All rows are made up for
the tests."""

import re

import pytest
from pyspark.sql import functions as F

from eventide.operators import scan


@pytest.fixture(scope="module")
def rows(spark):
    """One key with 20,000 rows, one with 5,000, a null key, and 500 keys with 8 each."""
    n = F.col("id")
    key = F.when(n < 20_000, "hot").when(n < 25_000, "warm").when(n >= 25_010, F.pmod(n, F.lit(500)).cast("string"))
    return spark.range(29_010).select(key.alias("key"), F.when(n < 25_000, n).otherwise(n * 1000).alias("seq"),
                                      F.repeat(n.cast("string"), 9).alias("payload"))


def test_only_large_keys_are_cut(rows):
    bucket = scan.auto_number_bucket(rows, ["key"], "seq", 1000)
    sizes = {r.key: (r.buckets, r.n) for r in rows.groupBy("key", bucket.alias("b")).count().groupBy("key").agg(
        F.count("*").alias("buckets"), F.max("count").alias("n")).collect()}
    assert 20 <= sizes["hot"][0] <= 41 and sizes["hot"][1] <= 1000
    assert 5 <= sizes["warm"][0] <= 11 and sizes["warm"][1] <= 1000
    assert {buckets for key, (buckets, _) in sizes.items() if key not in ("hot", "warm")} == {1}
    assert scan.auto_number_bucket(rows, ["key"], "seq") == scan.WHOLE_KEYS


def test_many_large_keys_share_a_width(rows, monkeypatch):
    monkeypatch.setattr(scan, "MOST_LARGE_KEYS", 1)
    bucket = scan.auto_number_bucket(rows, ["key"], "seq", 1000)
    assert rows.groupBy("key", bucket.alias("b")).count().where("key = 'warm'").agg(F.max("count")).first()[0] <= 1000


def test_one_shuffle_of_full_rows_without_broadcasts(spark, rows):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        bucket = scan.auto_number_bucket(rows, ["key"], "seq", 1000)
        out = scan.running(rows, ["key"], ["seq"], bucket, {"so_far": ("count", F.lit(1))})
        plan = out._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        shuffles = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
        assert len([columns for columns in shuffles if "payload" in columns]) == 1
        whole = scan.running(rows, ["key"], ["seq"], scan.WHOLE_KEYS, {"so_far": ("count", F.lit(1))})
        assert out.exceptAll(whole).isEmpty() and out.count() == 29_010
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
