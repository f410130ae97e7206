"""Where jobs write intermediate data, and how they cut lineage.

Intermediate tables (stream checkpoints, iterative graph state, materialised sorts) go
to the shared folder the cluster names in ``spark.checkpoint.dir``. The caller owns that
setting; the library only reads it. Where it is not set they go below the warehouse, which all
machines of a cluster share as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder set on the SparkContext, where the session exposes one."""
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:  # sessions without a local SparkContext (Spark Connect)
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data of this session.

    On a cluster, a warehouse on a local disk is no place for it: each machine would see its own files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or _context_checkpoint_dir(spark)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not spark.conf.get("spark.master", "local").startswith("local") and warehouse.startswith(("/", "file:")):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = f"{warehouse.rstrip('/')}/_checkpoints"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the configured shared folder."""
    if _context_checkpoint_dir(spark) is None:
        root = checkpoint_root(spark)
        try:
            spark.sparkContext.setCheckpointDir(root)
        except Exception:  # Spark Connect: the server applies spark.checkpoint.dir itself
            return


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    A reliable checkpoint survives the loss of executors, unlike a local one.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_and_release(df: DataFrame) -> DataFrame:
    """``materialize`` for large shuffles: the executors' disks are freed as soon as the copy is written.

    Otherwise Spark keeps shuffle files until it notices that nothing refers to them.
    """
    conf, setting = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(setting)
    conf.set(setting, "true")
    try:
        return materialize(df.select("*"))  # a plan made after the setting, which takes it up
    finally:
        conf.set(setting, before)


def materialize_in_tasks(df: DataFrame, tasks: int) -> DataFrame:
    """``materialize`` with ``tasks`` tasks after each shuffle.

    For steps that make far more rows than they read: Spark would size their tasks by what they read.
    """
    conf = df.sparkSession.conf
    settings = {"spark.sql.shuffle.partitions": str(tasks), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            conf.set(name, value)
        return materialize(df.select("*"))  # a plan made after the settings, which takes them up
    finally:
        for name, value in before.items():
            conf.set(name, value)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder with all files in it. Callers pass only folders that they have written themselves."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
