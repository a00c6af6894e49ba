"""Upserting the latest value per key into a database table.

Each batch is reduced to one row per key (the latest by ``(ts, seq)``),
written to a staging table with Spark's JDBC writer, and folded into the
target with one ``MERGE`` statement: update the row by key, insert it when
absent.  Writing the same batch again leaves the same table, and no key
ever gets two rows.  The statement is standard SQL; for databases without
``MERGE`` pass ``merge_sql`` (for example an ``INSERT ... ON DUPLICATE KEY
UPDATE``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def latest_per_key(df: DataFrame, key: str, value: str, ts: str = "ts",
                   seq: str = "seq", keep_order: bool = False) -> DataFrame:
    """One row per key with the value of its greatest ``(ts, seq)`` row; an
    aggregate with partial aggregation, so a hot key costs one row per task.
    With ``keep_order`` the winning ``ts`` and ``seq`` are kept too."""
    best = F.max_by(F.struct(F.col(value).alias(value), F.col(ts).alias(ts), F.col(seq).alias(seq)),
                    F.struct(F.col(ts), F.col(seq)))
    out = df.where(F.col(value).isNotNull()).groupBy(key).agg(best.alias("_best"))
    cols = [key, F.col(f"_best.{value}").alias(value)]
    if keep_order:
        cols += [F.col(f"_best.{ts}").alias(ts), F.col(f"_best.{seq}").alias(seq)]
    return out.select(*cols)


def merge_statement(target: str, staging: str, key_out: str, value_out: str,
                    order_out: tuple[str, str] | None = None) -> str:
    """Standard MERGE from the staging table, whose columns carry the
    target's names.  With ``order_out`` (the target's time and sequence
    columns) a row is only replaced by a newer one, so batches may arrive
    in any order."""
    if order_out is None:
        return (f"MERGE INTO {target} t USING {staging} s ON t.{key_out} = s.{key_out} "
                f"WHEN MATCHED THEN UPDATE SET {value_out} = s.{value_out} "
                f"WHEN NOT MATCHED THEN INSERT ({key_out}, {value_out}) "
                f"VALUES (s.{key_out}, s.{value_out})")
    ts_out, seq_out = order_out
    newer = (f"(t.{ts_out} IS NULL OR s.{ts_out} > t.{ts_out} "
             f"OR (s.{ts_out} = t.{ts_out} AND s.{seq_out} >= t.{seq_out}))")
    return (f"MERGE INTO {target} t USING {staging} s ON t.{key_out} = s.{key_out} "
            f"WHEN MATCHED AND {newer} THEN UPDATE SET {value_out} = s.{value_out}, "
            f"{ts_out} = s.{ts_out}, {seq_out} = s.{seq_out} "
            f"WHEN NOT MATCHED THEN INSERT ({key_out}, {value_out}, {ts_out}, {seq_out}) "
            f"VALUES (s.{key_out}, s.{value_out}, s.{ts_out}, s.{seq_out})")


def _execute(spark: SparkSession, url: str, statements, properties: dict) -> None:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
        conn.commit()
        stmt.close()
    finally:
        conn.close()


def upsert_latest(spark: SparkSession, batch: DataFrame, url: str, target: str,
                  key: str, value: str, key_out: str = "id", value_out: str = "temp",
                  staging: str | None = None, properties: dict | None = None,
                  merge_sql: str | None = None, key_type: str = "VARCHAR(255)",
                  order_out: tuple[str, str] | None = None) -> None:
    """Fold a batch of readings into the target table in one statement.

    The staging table is written by Spark's JDBC writer, which quotes
    column names; give ``key_out`` and ``value_out`` in the case the
    database stores unquoted names (upper case for most, lower case for
    some) so the statement finds them."""
    properties = dict(properties or {})
    staging = staging or f"{target}_staging"
    latest = latest_per_key(batch, key, value, keep_order=order_out is not None)
    cols = [F.col(key).alias(key_out), F.col(value).alias(value_out)]
    if order_out is not None:
        cols += [F.col("ts").alias(order_out[0]), F.col("seq").alias(order_out[1])]
    latest = latest.select(*cols)
    (latest.write.mode("overwrite").option("truncate", "true")
     .option("createTableColumnTypes", f"{key_out} {key_type}")
     .jdbc(url, staging, properties=properties))
    sql = merge_sql or merge_statement(target, staging, key_out, value_out, order_out)
    _execute(spark, url, [sql], properties)


def upsert_stream_batch(url: str, target: str, key: str, value: str, **kwargs):
    """A ``foreachBatch`` function that upserts every micro-batch."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(batch.sparkSession, batch, url, target, key, value, **kwargs)
    return apply
