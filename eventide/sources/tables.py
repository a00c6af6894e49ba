"""Tables stored as parquet under one folder, one ``<name>.parquet`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, columns=None) -> DataFrame:
    """Read one table; selecting columns here lets the scan prune the rest."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Bounded scan of text files: one row per line, column ``value``."""
    return spark.read.text(path)


def inline_table(spark: SparkSession, rows, schema) -> DataFrame:
    """Literal rows, such as a small control table, as a DataFrame."""
    return spark.createDataFrame(rows, schema)
