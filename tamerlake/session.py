"""Spark session settings and the shared checkpoint folder.

The jobs lean on adaptive query execution: it coalesces small shuffle
partitions, turns a sort-merge join into a broadcast join once the real size of
a side is known, and splits skewed partitions of a hot key (a single guild or
species can hold a large share of all rows).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (seen species-player pairs, running counts) lives in
    # RocksDB on local disk instead of the executor heap, with changelog
    # checkpoints so each micro-batch uploads only what changed.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "tamerlake",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the engine's defaults.

    On a cluster, leave ``master`` unset and size ``shuffle_partitions`` to the
    data (roughly input bytes / 128 MB); adaptive execution coalesces the rest.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, as the cluster names it.

    Reads ``spark.checkpoint.dir`` from the session and registers it with the
    SparkContext.  A job that cuts lineage must do so on shared storage, so
    without the setting the folder lies in the warehouse, which every executor
    reaches anyway, and never in a machine-local temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        configured = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder for this application's files."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "tamerlake", spark.sparkContext.applicationId, *parts)


def stored(df: DataFrame, name: str, folder: str = "stored") -> DataFrame:
    """Write ``df`` to the shared checkpoint folder once and return the stored rows.

    Later steps read the files instead of recomputing the plan, also after an
    executor is lost, and Spark knows how large they are when it plans a join.
    """
    path = scratch_path(df.sparkSession, folder, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
