"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job expects: UTC calendar, adaptive execution, no Python rows.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Shuffle partitions are coalesced or split by adaptive execution towards this size;
    # set spark.sql.shuffle.partitions high enough for the largest stage of a run.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # No web UI by default; pass {"spark.ui.enabled": "true"} to build_session to have one.
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "cardwatch", conf: dict | None = None) -> SparkSession:
    """Create (or get) a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; months, days and hours are UTC everywhere."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage, stage results or keep streaming checkpoints write under
    it, so every executor and a restarted driver can reach their files. Only a
    local-mode session without the setting gets a scratch folder of its own; on a
    cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="cardwatch-")
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder ``<checkpoint root>/<name>-<unique id>`` for one run's files."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on its file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hadoop_path).isDirectory())


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the context's checkpoint directory at the shared folder when it is unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = os.path.join(checkpoint_root(spark), "checkpoints")
    sc.setCheckpointDir(root)
    return root
