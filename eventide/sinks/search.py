"""Indexing documents into a search index in bulk.

Every document carries a deterministic id, so indexing the same rows again
replaces documents instead of adding copies.  The bulk body is the
newline-delimited action/document pairs of the common ``_bulk`` API; it is
built in Spark and either stored as text files or handed, one partition at
a time, to a caller's transport (for example an HTTP client), so documents
travel in batches from the executors and never through the driver.
"""

from __future__ import annotations

from typing import Callable, Iterable

from pyspark.sql import DataFrame, functions as F


def bulk_lines(docs: DataFrame, id_col: str = "doc_id", index_col: str = "index",
               doc_col: str = "document") -> DataFrame:
    """Two lines per document: the index action with its id, then the body."""
    action = F.to_json(F.struct(F.struct(F.col(index_col).alias("_index"),
                                         F.col(id_col).alias("_id")).alias("index")))
    return docs.select(F.concat_ws("\n", action, F.col(doc_col)).alias("value"))


def write_bulk_files(docs: DataFrame, path: str) -> None:
    """Store the bulk body as text files, ready to post as they are."""
    bulk_lines(docs).write.mode("overwrite").text(path)


def send_bulk(docs: DataFrame, transport: Callable[[str], None], batch_size: int = 1000) -> None:
    """Post the bulk body in requests of at most ``batch_size`` documents
    from every partition through ``transport(body)``."""
    def post_partition(rows: Iterable) -> None:
        batch = []
        for row in rows:
            batch.append(row["value"])
            if len(batch) >= batch_size:
                transport("\n".join(batch) + "\n")
                batch = []
        if batch:
            transport("\n".join(batch) + "\n")
    bulk_lines(docs).foreachPartition(post_partition)
