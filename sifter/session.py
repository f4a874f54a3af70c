"""Session helpers: a tuned local session and a shared work folder for job outputs."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings every job here relies on: adaptive execution re-plans joins and
# shuffles at runtime (broadcast when a side is measured small, coalesce tiny
# partitions, split skewed ones), and UTC keeps timestamps stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Stream state lives on disk with a small cache, not in the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Remove a checkpoint's files once the DataFrame built on it is gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "sifter", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and published tables.

    Taken from ``spark.checkpoint.dir`` (the cluster's shared storage). When the
    session has none, the SQL warehouse folder is used, which is also a shared
    location on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_sifter"
    return root.rstrip("/")


def output_path(spark: SparkSession, job: str, source: str, *parts: str) -> str:
    """A stable output folder for ``job`` run over input folder ``source``.

    The same job over the same inputs always maps to the same folder, so a
    rerun overwrites its earlier outputs instead of adding to them.
    """
    tag = hashlib.md5(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return "/".join([shared_root(spark), job, tag, *parts])
