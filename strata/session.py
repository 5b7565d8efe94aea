"""Session helpers: where jobs keep their tables and checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (else the warehouse folder).

    Jobs that need somewhere to put tables or streaming checkpoints and are not given a
    location use this folder, which on a cluster must be on shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        # Without a checkpoint folder, use the session's table warehouse, which a cluster
        # also keeps on shared storage.
        root = spark.conf.get("spark.sql.warehouse.dir") + "/strata-work"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the shared folder of ``spark.checkpoint.dir``."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/rdd")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` beneath the shared root."""
    return f"{shared_root(spark)}/strata/{name}-{uuid.uuid4().hex[:12]}"
