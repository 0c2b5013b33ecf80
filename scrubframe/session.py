"""Session settings and the shared working folder.

Jobs that write tables, models or checkpoints put them under one shared
folder.  On a cluster that folder is the one named by ``spark.checkpoint.dir``
(or ``spark.scrubframe.outputDir`` when set), which every executor can reach.
Only a local session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.scrubframe.outputDir"


def build_session(app: str = "scrubframe", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the operators are written for: UTC,
    adaptive execution, ANSI mode, and no web UI."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    b = (b.config("spark.sql.session.timeZone", "UTC")
          .config("spark.sql.adaptive.enabled", "true")
          .config("spark.sql.adaptive.skewJoin.enabled", "true")
          .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
          .config("spark.ui.enabled", "false")
          .config("spark.sql.ansi.enabled", "true"))
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the session; a local session without one gets a new temporary
    folder, while a cluster session without one is an error, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    # The configured folder itself: Spark's own checkpoint path ends in a
    # folder that is new in every session.
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    d = sc.getCheckpointDir()
    if d:
        return d
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="scrubframe-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def output_root(spark: SparkSession) -> str:
    """Root folder for tables and models written by the jobs."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if root:
        return root
    base = checkpoint_dir(spark)
    return base.rstrip("/") + "/scrubframe-output"


def new_output_path(spark: SparkSession, what: str) -> str:
    """A path that does not exist yet, for one run's output named ``what``."""
    return f"{output_root(spark).rstrip('/')}/{what}/{uuid.uuid4().hex}"


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_fs_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop file system."""
    if is_local_path(path):
        return os.path.exists(local_fs_path(path))
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a plain file (not a folder), on any file system."""
    if is_local_path(path):
        return os.path.isfile(local_fs_path(path))
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isFile()


def written(df, path: str, partition_by: list[str] | None = None):
    """Write ``df`` to the new folder ``path`` and return the table read back,
    so that a job's result is computed once."""
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.parquet(path)


def materialize(df, name: str, partition_by: list[str] | None = None):
    """Write ``df`` once as a Parquet table under the shared checkpoint folder
    and return the table read back.

    This cuts the lineage like a checkpoint, but computes the plan only once
    (an RDD checkpoint recomputes it unless it is also cached), and executors
    lost later recompute nothing upstream of the table.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/scrubframe-tables/{name}-{uuid.uuid4().hex}"
    return written(df, path, partition_by)
