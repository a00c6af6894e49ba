"""Moving data in and out: the sensor topic, publishing text lines, the
latest-temperature table upsert and the sensor search index.

``topic_messages``: ``partition, offset, topic, key, value, timestamp`` as
a consumer receives them.  ``sensor_temps``: ``id, temp``, the upsert
target before the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.functions.parsing import epoch_millis
from eventide.functions.rendering import shortest_double_text
from eventide.sinks import jdbc, search, topic
from eventide.sinks.files import write_table
from eventide.sources import topic as topic_source
from eventide.sources.tables import read_table
from eventide.streaming.runner import new_job, read_output, run_until_caught_up

SEARCH_INDEX = "sensor"

# SQL over the same tables that states what the queries below return; the
# tests compare each query with it.
READ_TOPIC_VALUES_SQL = """
SELECT partition, "offset", decode(value) AS value FROM topic_messages
"""

PARSE_TOPIC_READINGS_SQL = """
WITH split_values AS (
  SELECT partition, "offset", string_split(decode(value), ',') AS f
  FROM topic_messages WHERE value IS NOT NULL
)
SELECT partition, "offset", f[1] AS sensor_id,
       to_timestamp(0) + to_milliseconds(TRY_CAST(f[2] AS BIGINT)) AS ts,
       CAST(f[3] AS DOUBLE) AS temperature
FROM split_values
WHERE len(f) = 3 AND f[1] <> '' AND regexp_full_match(f[2], '-?[0-9]+')
  AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[3], '[+-]?[0-9]+(\\.[0-9]+)?')
"""

WRITE_TOPIC_VALUES_SQL = """
SELECT seq, encode(value) AS value FROM text_lines
"""

UPSERT_LATEST_TEMPS_SQL = """
WITH ranked AS (
  SELECT sensor_id AS id, temperature,
         row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC, seq DESC) AS rn
  FROM sensor_readings WHERE temperature IS NOT NULL
),
latest AS (SELECT id, temperature FROM ranked WHERE rn = 1)
SELECT coalesce(l.id, t.id) AS id, coalesce(l.temperature, t.temp) AS temp
FROM latest l FULL OUTER JOIN sensor_temps t ON l.id = t.id
"""

INDEX_SENSOR_DOCUMENTS_SQL = """
SELECT CAST(seq AS VARCHAR) AS doc_id, 'sensor' AS "index",
       json_object('data', '(' || sensor_id || ', ' || CAST(epoch_us(ts) // 1000 AS VARCHAR)
                   || ', ' || coalesce(CAST(temperature AS VARCHAR), 'null') || ')')::VARCHAR
         AS document
FROM sensor_readings
"""


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_messages",
                      ["partition", "offset", "topic", "key", "value", "timestamp"])


def read_topic_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every message's value as text (invalid UTF-8 becomes U+FFFD)."""
    return topic_source.read_topic_values(_records(spark, folder))


def parse_topic_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sensor readings of the well-formed messages."""
    return topic_source.parse_topic_readings(_records(spark, folder))


def topic_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed messages with partition, offset and raw value."""
    return topic_source.topic_rejects(_records(spark, folder))


def write_topic_values(spark: SparkSession, folder: str) -> DataFrame:
    """The records handed to the topic for every text line: ``seq, value``
    with the line encoded as UTF-8 (the key is null)."""
    lines = read_table(spark, folder, "text_lines", ["seq", "value"])
    return lines.select("seq", F.encode(F.col("value"), "UTF-8").alias("value"))


def publish_text_lines(spark: SparkSession, folder: str, bootstrap_servers: str,
                       topic_name: str) -> None:
    """Publish every text line to the topic, at least once."""
    lines = read_table(spark, folder, "text_lines", ["value"])
    topic.publish(topic.topic_records(lines), bootstrap_servers, topic_name)


def upsert_latest_temps(spark: SparkSession, folder: str) -> DataFrame:
    """The target table after the upsert: every id of the old table or the
    readings, with the latest reading's temperature (greatest ``ts, seq``)
    where the sensor has one, else its old temperature."""
    readings = read_table(spark, folder, "sensor_readings",
                          ["seq", "sensor_id", "ts", "temperature"])
    latest = jdbc.latest_per_key(readings, "sensor_id", "temperature")
    target = read_table(spark, folder, "sensor_temps", ["id", "temp"])
    merged = latest.join(target, latest["sensor_id"] == target["id"], "full_outer")
    return merged.select(F.coalesce(latest["sensor_id"], target["id"]).alias("id"),
                         F.coalesce(latest["temperature"], target["temp"]).alias("temp"))


def upsert_latest_temps_to_database(spark: SparkSession, folder: str, url: str,
                                    target: str = "temps", properties: dict | None = None) -> None:
    """Fold the readings into a database table by id, one statement per batch."""
    readings = read_table(spark, folder, "sensor_readings",
                          ["seq", "sensor_id", "ts", "temperature"])
    jdbc.upsert_latest(spark, readings, url, target, "sensor_id", "temperature",
                       properties=properties)


def index_sensor_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One search document per reading: ``doc_id`` (seq as text), the index
    and ``{"data":"(<sensor_id>, <epoch ms>, <temperature>)"}``."""
    readings = read_table(spark, folder, "sensor_readings",
                          ["seq", "sensor_id", "ts", "temperature"])
    data = F.concat(F.lit("("), F.col("sensor_id"), F.lit(", "),
                    epoch_millis("ts").cast("string"), F.lit(", "),
                    F.coalesce(shortest_double_text("temperature"), F.lit("null")), F.lit(")"))
    return readings.select(F.col("seq").cast("string").alias("doc_id"),
                           F.lit(SEARCH_INDEX).alias("index"),
                           F.to_json(F.struct(data.alias("data"))).alias("document"))


def write_sensor_bulk_files(spark: SparkSession, folder: str, out_path: str) -> None:
    """Store the bulk indexing body for every reading as text files."""
    search.write_bulk_files(index_sensor_documents(spark, folder), out_path)


def write_topic_readings(spark: SparkSession, folder: str, out_path: str,
                         quarantine_path: str) -> None:
    """Store typed readings and quarantine malformed messages."""
    write_table(parse_topic_readings(spark, folder), out_path)
    write_table(topic_quarantine(spark, folder), quarantine_path)


def consume_topic_values(spark: SparkSession, bootstrap_servers: str, topic_name: str,
                         run_id: str | None = None) -> DataFrame:
    """Consume the topic from the earliest offset and append every message
    value as text to a table; offsets live in the job's checkpoint, so a
    restarted consumer resumes where it stopped without skipping messages."""
    folders = new_job(spark, "consume_topic_values", run_id)
    values = topic_source.read_topic_values(topic_source.subscribe(spark, bootstrap_servers,
                                                                   topic_name))
    run_until_caught_up(values, folders)
    return read_output(spark, folders, "partition int, offset bigint, value string")
