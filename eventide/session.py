"""Session settings the operators rely on, and the shared checkpoint folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job of this library expects: UTC wall-clock rendering,
# adaptive execution (skew splitting, partition coalescing) and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "eventide",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Stream checkpoints, lineage cuts and job-owned intermediate tables live
    under it, so they survive the loss of any executor.  The setting is read
    from the session; when the cluster names none, a folder under the
    session's warehouse location is used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        # The warehouse folder is the session's shared storage location.
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
    return root


def job_folder(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """A folder for one run of a job under the shared checkpoint root."""
    run_id = run_id or uuid.uuid4().hex[:12]
    return os.path.join(checkpoint_root(spark), "eventide", name, run_id)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register ``spark.checkpoint.dir`` with the context so ``checkpoint()`` works."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS, object store)."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder on its file system if it is missing."""
    hpath, fs = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        fs.mkdirs(hpath)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The existing paths that a pattern with ``*`` or ``{a,b}`` stands for."""
    hpath, fs = _hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hpath) or []]


def remove_path(spark: SparkSession, path: str) -> None:
    """Remove a folder with all it holds. Only for folders that the caller has made."""
    hpath, fs = _hadoop_path(spark, path)
    fs.delete(hpath, True)
