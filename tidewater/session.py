"""Where jobs keep the tables and scratch data they write.

Every table the pipeline writes, and every intermediate that cuts lineage, lives under the
shared folder named by ``spark.checkpoint.dir``.  On a cluster that setting must point at
storage all executors see (HDFS, S3, ...); it is read from the session, never invented.
Only a local-mode session without the setting gets a private folder, so that a laptop
or a test run works out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for written tables, from ``spark.checkpoint.dir``."""
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="tidewater-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the work root for one run's table or scratch data."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def fs_path(spark: SparkSession, path: str):
    """The Hadoop file system serving ``path`` and the path as a Hadoop ``Path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the (possibly remote) file system."""
    fs, hpath = fs_path(spark, path)
    return bool(fs.exists(hpath))


def read_text(spark: SparkSession, path: str) -> str | None:
    """The content of a small text file, or None if there is no such file."""
    fs, hpath = fs_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or replace a small text file."""
    fs, hpath = fs_path(spark, path)
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def remove_own_scratch(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the calling job created itself in this run."""
    fs, hpath = fs_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh Parquet folder under the work root and read it back.

    This cuts lineage: later stages (and retried tasks after an executor loss) read the
    written files instead of recomputing the whole plan.
    """
    spark = df.sparkSession
    path = new_location(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
