"""Session helpers: a tuned SparkSession for local runs and the shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(app_name: str = "forecourt", cores: int | str = "*", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a local SparkSession with adaptive execution and a UTC clock."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession, *parts: str) -> str:
    """The folder ``parts`` under the cluster's shared checkpoint directory, the same in every run.

    Tables and streaming progress must live on storage every executor can reach,
    so the folder comes from ``spark.checkpoint.dir`` (set by the cluster). Only a local session,
    whose executors share the driver's disk, may do without and uses ``spark.sql.warehouse.dir``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return "/".join([root.rstrip("/"), "forecourt", *parts])


def shared_scratch(spark: SparkSession, *parts: str) -> str:
    """A fresh folder for one run, see :func:`shared_folder`."""
    return shared_folder(spark, *parts, uuid.uuid4().hex)
