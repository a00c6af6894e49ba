"""Mix sources of documents to target weights by systematic sampling.

Within a source, every document is expected in the mix the same number of
times. These expectations are summed up from the largest document to the
smallest, one random offset is added, and a document is taken once for each whole
number its step crosses. Neighbours in this order are of nearly equal size, and
the offset is the best of a few random ones, so the words taken come close to the
target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import job_folder

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3


def word_count(text: str) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """Targets of sources (``source``, ``source_size``): ``target`` shares the
    total size by weight. Sources in code point order, null last, take the
    weights in turn. A target stops at ``most`` times the source's size, and the
    others share the excess by weight.

    A source stops sooner the smaller its size per weight is. So, in that order,
    the sources that stop are the first ones whose limit is below their share
    of what the earlier ones leave over.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    place = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    named = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), place))
    rank = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    before, rest = rank.rowsBetween(Window.unboundedPreceding, -1), rank.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    limit = most * F.col("source_size")
    ranked = named.withColumns({
        "limit": limit, "left": F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0)),
        "weights_left": F.sum("weight").over(rest)})
    ranked = ranked.withColumn("level", F.when(F.col("limit") < F.col("left") * F.col("weight") / F.col("weights_left"), None)
                               .otherwise(F.col("left") / F.col("weights_left")))
    first = F.first("level", ignorenulls=True).over(rank.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return ranked.select("source", "source_size", F.least(
        F.col("limit").cast("double"), F.coalesce(first * F.col("weight"), F.col("limit").cast("double"))).alias("target"))


def copies(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 0, offsets: int = 16) -> DataFrame:
    """How often to take each document (``doc_id``, ``source``, ``text``).

    Returns ``doc_id``, ``code`` (a hash of the text), ``size`` in words, its source's
    ``source_size`` and ``target``, and ``copies``, for each row. Texts that are
    null or have no words are as large as 0 and are never taken. Reruns agree.

    Documents are numbered in parallel: ranges of the order are numbered on
    their own, and each range adds the numbers of the ranges before it. So a
    source that holds most rows is spread over many tasks.
    """
    spark = documents.sparkSession
    folder = job_folder(spark, "mixing")
    sized = documents.select("doc_id", "source", F.xxhash64("text").alias("code"), word_count("text").alias("size"))
    # rows without any difference may swap places, as they are taken equally well
    sized = sized.withColumn("tie", F.monotonically_increasing_id())
    keys = ["source", F.desc("size"), "doc_id"]
    ordered = sized.repartitionByRange(*keys, "tie").withColumn("part", F.spark_partition_id())
    ordered.write.parquet(f"{folder}/ordered")
    ordered = spark.read.schema(ordered.schema).parquet(f"{folder}/ordered")

    # one row for each source in each range
    ranges = ordered.groupBy("part", "source").agg(
        F.count(F.when(F.col("size") > 0, 1)).alias("n"), F.sum("size").alias("words"))
    earlier = F.sum("n").over(Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.withColumn("earlier", F.coalesce(earlier, F.lit(0)))
    goals = targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights)
    ranges = ranges.join(goals.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("part").alias("in_part"), "of", "earlier", "source_size", "target")
    numbered = ordered.withColumn("number", F.row_number().over(
        Window.partitionBy("part", "source", F.col("size") > 0).orderBy(F.desc("size"), "doc_id", "tie")))
    numbered = numbered.join(ranges, (F.col("part") == F.col("in_part")) & F.col("source").eqNullSafe(F.col("of")))
    numbered = numbered.select("doc_id", "code", "source", "size", "source_size", "target",
                               (F.col("earlier") + F.col("number")).alias("place"))
    numbered.write.parquet(f"{folder}/numbered")
    numbered = spark.read.schema(numbered.schema).parquet(f"{folder}/numbered")

    def taken(offset: Column) -> Column:
        each = F.col("target") / F.nullif(F.col("source_size"), F.lit(0))
        reached = lambda place: F.floor(place * each + offset)
        return F.when(F.col("size") > 0, reached(F.col("place")) - reached(F.col("place") - 1)).otherwise(0)

    def drawn(turn: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(turn), "source"), F.lit(1 << 30)) / F.lit(1 << 30)

    missed = [F.struct(F.abs(F.sum(F.col("size") * taken(drawn(turn))) - F.first("target")), drawn(turn).alias("offset"))
              for turn in range(offsets)]
    best = numbered.groupBy("source").agg(F.least(*missed)["offset"].alias("offset")).withColumnRenamed("source", "of")
    return numbered.join(best, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "code", "size", "source_size", "target", taken(F.col("offset")).cast("int").alias("copies"))


def mixed(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its columns
    as they are. Rows that repeat an id and a text share their copies evenly,
    rounded up."""
    shares = copies(documents, weights).groupBy(F.col("doc_id").alias("id"), "code").agg(
        F.ceil(F.avg("copies")).cast("int").alias("copies")).where("copies > 0")
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("row.text") == F.col("code"))
    repeated = rows.join(shares, same).select("row", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select("row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents by source: how many words to take of each."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return copies(documents).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
