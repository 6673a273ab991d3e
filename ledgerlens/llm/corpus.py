"""Reading corpus tables and keeping intermediate results, shared by the corpus jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.storage import fresh_path, write_table
from ledgerlens.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Table ``table`` of the corpus kept in ``folder``."""
    return spark.read.parquet(table_path(folder, table))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder in the cluster's shared storage and read it back.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    return write_table(df, fresh_path(df.sparkSession, label))


def tokenizer_path(name: str = WORD_TOKENIZER) -> str:
    """File ``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
