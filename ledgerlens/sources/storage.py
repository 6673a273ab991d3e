"""Where jobs keep intermediate and published data.

Intermediate tables and Spark checkpoints go under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never a machine-local one. Only a
local-mode session without that setting gets a private folder under the
system temporary directory, which is what tests run with.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, configuring it if needed.

    A cluster must name a shared folder in ``spark.checkpoint.dir``; if it is
    missing there, a clear error is raised instead of writing to a local disk
    that other executors cannot see.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder "
        "(for example on HDFS or an object store) before running this job")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark).rstrip('/')}/ledgerlens/{label}-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Unlike a local checkpoint, the files survive the loss of the executors
    that computed them, and later reads see exactly the same rows even when
    the producing plan is not deterministic.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a session view and return the view's DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def write_table(df: DataFrame, path: str, *, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a DataFrame reading it back."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
