"""Session helpers: a local session for development, and the shared folder
where jobs cut lineage and keep streaming progress."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, app: str = "bidscope", extra: dict | None = None) -> SparkSession:
    """A local session tuned for small inputs: few shuffle partitions, AQE on, UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir` (or set on the context).

    Jobs write intermediate tables and streaming progress under it, so that a
    lost executor or a restarted job finds them. On a cluster it must be set
    and name shared storage; only a local-mode session without one gets a
    fresh folder of its own (and the context's checkpoint folder is set to it).
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running this job")
        root = tempfile.mkdtemp(prefix="bidscope-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint root for one run of job `name`."""
    return os.path.join(checkpoint_root(spark), "bidscope", f"{name}-{uuid.uuid4().hex[:12]}")
