"""Tables that only ever grow, a partition per batch.

Each batch is written to a partition of its own. A stop can only leave the current batch incomplete, and applying that
batch again replaces its partition and nothing else. :mod:`ledgerlens.operators.keyed` keeps one row per key instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"


def write_batch(df: DataFrame, path: str, batch: int | str) -> None:
    """Write ``df`` as the partition of ``batch``, replacing what an earlier attempt left there."""
    (df.withColumn(BATCH, F.lit(batch))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH).parquet(path))


def read_batches(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All rows written to ``path``, or those of batches numbered below ``before``.

    The schema is declared, so a table whose batches were all empty reads as empty, and so does
    one that has not been written yet.
    """
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    kind = T.StringType() if before is None else T.LongType()
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField(BATCH, kind)])).parquet(path)
    return (rows if before is None else rows.filter(F.col(BATCH) < before)).drop(BATCH)


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path object."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def _exists(spark: SparkSession, path: str) -> bool:
    fs, target = file_system(spark, path)
    return bool(fs.exists(target))


def applied_batches(spark: SparkSession, progress: str) -> set[str]:
    """Batch labels already applied: the marker files in the progress folder."""
    fs, target = file_system(spark, progress)
    if not fs.exists(target):
        return set()
    return {status.getPath().getName() for status in fs.listStatus(target)
            if not status.getPath().getName().startswith((".", "_"))}


def record_batch(spark: SparkSession, progress: str, label: str) -> None:
    """Record that batch ``label`` has been applied, as an empty marker file named after it.

    Creating one small file is atomic on HDFS and object stores alike, and
    needs no Spark job.
    """
    fs, target = file_system(spark, progress)
    fs.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target, label), True).close()
