"""Records of a message topic, as a consumer receives them.

The records have the message-queue shape ``partition, offset, topic, key,
value, timestamp`` with binary key and value.  The same functions serve a
batch read of an exported topic and a live ``readStream.format("kafka")``
subscription, since both produce that shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from eventide.functions.parsing import (
    epoch_millis_to_ts, is_plain_decimal, strict_long,
)


def decode_utf8(value) -> F.Column:
    """Bytes to text; sequences that are not valid UTF-8 become U+FFFD."""
    value = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(value.cast("string"))


def read_topic_values(records: DataFrame) -> DataFrame:
    """One row per message, redeliveries and malformed values included:
    ``partition, offset, value`` with the value decoded as text (null stays null)."""
    return records.select("partition", "offset", decode_utf8("value").alias("value"))


def _classified(records: DataFrame) -> DataFrame:
    text = decode_utf8("value")
    fields = F.split(text, ",", -1)
    millis = strict_long(F.get(fields, 1))
    temp_text = F.get(fields, 2)
    valid = (text.isNotNull() & (F.size(fields) == 3) & (F.get(fields, 0) != "")
             & millis.isNotNull() & is_plain_decimal(temp_text))
    return records.select(
        "partition", "offset", F.col("value").alias("raw_value"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
        F.get(fields, 0).alias("sensor_id"), epoch_millis_to_ts(millis).alias("ts"),
        temp_text.try_cast("double").alias("temperature"))


def parse_topic_readings(records: DataFrame) -> DataFrame:
    """Typed readings of the well-formed messages:
    ``partition, offset, sensor_id, ts, temperature``."""
    return (_classified(records).where("valid")
            .select("partition", "offset", "sensor_id", "ts", "temperature"))


def topic_rejects(records: DataFrame) -> DataFrame:
    """The quarantine: ``partition, offset`` and the raw value of malformed messages."""
    return (_classified(records).where(~F.col("valid"))
            .select("partition", "offset", F.col("raw_value").alias("value")))


def subscribe(spark, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest",
              max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A live subscription to ``topic`` from the earliest offset, with the
    record shape the functions above expect.  Offsets are kept in the
    query's checkpoint, so a restarted consumer resumes without skipping
    messages.  Needs the Kafka data source package on the classpath."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()
