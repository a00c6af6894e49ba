"""Publishing records to a message topic.

Records are ``key binary`` (null here) and ``value binary``, the shape the
Kafka data source writes.  Delivery is at least once: a replayed batch may
publish a record again but never skips one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def topic_records(df: DataFrame, value_col: str = "value") -> DataFrame:
    """``key`` null and ``value`` the text encoded as UTF-8, unchanged."""
    return df.select(F.lit(None).cast("binary").alias("key"),
                     F.encode(F.col(value_col), "UTF-8").alias("value"))


def publish(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Batch write to a topic with the Kafka data source (its package must
    be on the classpath)."""
    (records.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())


def publish_stream(records: DataFrame, bootstrap_servers: str, topic: str,
                   checkpoint: str):
    """Streaming write to a topic; the checkpoint makes a restart resume
    where it stopped, re-sending at most the last unfinished batch."""
    return (records.select("key", "value").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic).option("checkpointLocation", checkpoint).start())
