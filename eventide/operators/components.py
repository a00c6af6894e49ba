"""Connected groups in a table of links, found in a few joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import job_folder


def connected_groups(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, group_id`` for every node with a link to another one; ``group_id`` is
    the smallest node that can be reached.

    Links are turned into stars: every round ties a node's neighbours to the smallest
    of them instead of to the node, first its larger ones, then its smaller ones. The
    number of links never grows, long chains halve in each round, and a node with very
    many links is only ever aggregated or joined. Each round is written to the shared
    checkpoint folder.
    """
    spark, folder = links.sparkSession, job_folder(links.sparkSession, "connected_groups")
    tied = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).where("node != to").distinct()
    before, turn = None, 0
    while True:
        both = tied.unionByName(tied.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least("node", F.min("to")).alias("least"))
        larger = both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        least = larger.groupBy("node").agg(F.min("to").alias("least"))
        smaller = larger.join(least, "node").where("to != least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        least.select("node", F.col("least").alias("to")).union(smaller).distinct().write.parquet(f"{folder}/{turn}")
        tied = spark.read.schema(tied.schema).parquet(f"{folder}/{turn}")
        now = tied.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before, turn = now, turn + 1
    centres = tied.select(F.col("to").alias("node"), F.col("to").alias("group_id")).distinct()
    return tied.select("node", F.col("to").alias("group_id")).union(centres)
