"""Sinks: the database upsert on an in-memory embedded database (inside the
Spark JVM, no server), bulk search bodies and topic records."""

import json
import os

from pyspark.sql import functions as F

from eventide.sinks import jdbc, search, topic


def _execute(spark, url, sql):
    conn = spark.sparkContext._jvm.java.sql.DriverManager.getConnection(url)
    try:
        conn.createStatement().execute(sql)
    finally:
        conn.close()


def test_upsert_is_idempotent(spark):
    url = "jdbc:derby:memory:upserts;create=true"
    _execute(spark, url, "CREATE TABLE temps (id VARCHAR(64) PRIMARY KEY, temp DOUBLE)")
    _execute(spark, url, "INSERT INTO temps VALUES ('a', 1.0)")
    batch = spark.createDataFrame(
        [(1, "a", "2026-03-02 00:00:01", 5.0), (2, "a", "2026-03-02 00:00:02", 2.0),
         (3, "b", "2026-03-02 00:00:01", 3.0), (4, "b", "2026-03-02 00:00:05", None)],
        "seq long, sensor_id string, ts string, temperature double").withColumn("ts", F.to_timestamp("ts"))
    for _ in range(2):
        jdbc.upsert_latest(spark, batch, url, "temps", "sensor_id", "temperature",
                           key_out="ID", value_out="TEMP")
    rows = spark.read.jdbc(url, "temps").collect()
    assert sorted((r["ID"], r["TEMP"]) for r in rows) == [("a", 2.0), ("b", 3.0)]


def test_bulk_body_has_ids(spark, scratch_dir):
    docs = spark.createDataFrame([("7", "sensor", '{"data":"(sensor_7, 1, 65.3)"}')],
                                 "doc_id string, index string, document string")
    lines = search.bulk_lines(docs).collect()[0][0].split("\n")
    assert json.loads(lines[0]) == {"index": {"_index": "sensor", "_id": "7"}}
    assert json.loads(lines[1])["data"] == "(sensor_7, 1, 65.3)"
    sent = os.path.join(scratch_dir, "sent")
    os.makedirs(sent)

    def transport(body):
        with open(os.path.join(sent, f"{abs(hash(body))}.ndjson"), "w") as fh:
            fh.write(body)
    search.send_bulk(docs, transport)
    assert len(os.listdir(sent)) == 1


def test_topic_records_round_trip(spark):
    df = spark.createDataFrame([("hello world kafka",), ("",), ("  ",)], "value string")
    recs = topic.topic_records(df)
    back = [r[0] for r in recs.select(F.col("value").cast("string")).collect()]
    assert back == ["hello world kafka", "", "  "]
    assert recs.where(F.col("key").isNotNull()).count() == 0


def test_upsert_keeps_newer_rows_across_batches(spark):
    url = "jdbc:derby:memory:ordered;create=true"
    _execute(spark, url, "CREATE TABLE temps (id VARCHAR(64) PRIMARY KEY, temp DOUBLE, "
                         "ts TIMESTAMP, seq BIGINT)")
    schema = "seq long, sensor_id string, ts string, temperature double"
    newer = spark.createDataFrame([(5, "a", "2026-03-02 00:00:09", 9.0)], schema)
    older = spark.createDataFrame([(1, "a", "2026-03-02 00:00:01", 1.0),
                                   (2, "b", "2026-03-02 00:00:01", 2.0)], schema)
    for batch in (newer, older, newer):
        jdbc.upsert_latest(spark, batch.withColumn("ts", F.to_timestamp("ts")), url, "temps",
                           "sensor_id", "temperature", key_out="ID", value_out="TEMP",
                           order_out=("TS", "SEQ"))
    rows = spark.read.jdbc(url, "temps").collect()
    assert sorted((r["ID"], r["TEMP"]) for r in rows) == [("a", 9.0), ("b", 2.0)]


def test_streamed_upsert_equals_batch(spark, sf001, scratch_dir):
    from eventide.plans import delivery, streams
    from tests.helpers import assert_matches_sql
    from tests.test_streams import split_table
    url = "jdbc:derby:memory:streamed;create=true"
    _execute(spark, url, "CREATE TABLE temps (id VARCHAR(64) PRIMARY KEY, temp DOUBLE, "
                         "ts TIMESTAMP, seq BIGINT)")
    for row in spark.read.parquet(f"{sf001}/sensor_temps.parquet").collect():
        _execute(spark, url, f"INSERT INTO temps (id, temp) VALUES ('{row['id']}', {row['temp']})")
    split_table(spark, sf001, "sensor_readings", scratch_dir, 3)
    streams.upsert_latest_temps_stream(spark, scratch_dir, url, key_out="ID", value_out="TEMP",
                                       order_out=("TS", "SEQ"), max_files=1)
    table = spark.read.jdbc(url, "temps").select(F.col("ID").alias("id"), F.col("TEMP").alias("temp"))
    assert_matches_sql(table, sf001, delivery.UPSERT_LATEST_TEMPS_SQL)
