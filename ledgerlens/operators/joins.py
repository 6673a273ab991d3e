"""Join shapes that stay balanced when one key carries a large share of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPREAD = 16


def lookup(rows: DataFrame, table: DataFrame, key: str, spread_by: str, how: str = "inner",
           spread: int = SPREAD) -> DataFrame:
    """``rows JOIN table USING (key)`` with each key's rows spread over ``spread`` partitions.

    ``table`` is much smaller than ``rows`` (account figures beside postings, say). It is
    repeated once per part, and a hash of the column ``spread_by`` deals a key's rows to the
    parts, so a key with a third of all rows does not land in one task. The shape does not
    depend on adaptive execution, which can't split a join whose input comes straight from an
    aggregation or whose partitioning a later step needs. ``how`` is ``inner`` or ``left``.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(spread)).cast("int"))
    parts = table.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    return dealt.join(parts, [key, "_part"], how).drop("_part")


def without_rows(keys: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """The rows of ``keys`` whose key does not occur in ``rows``.

    Only the distinct keys of ``rows`` are shuffled, so a hot key is one row by then.
    """
    present = rows.select(key).filter(F.col(key).isNotNull()).distinct()
    return keys.join(present, key, "left_anti")


def keep_unmatched(keys: DataFrame, rows: DataFrame, key: str, spread_by: str) -> DataFrame:
    """``keys LEFT JOIN rows USING (key)`` for few ``keys`` and many ``rows``, some keys hot."""
    return lookup(rows, keys, key, spread_by).unionByName(
        without_rows(keys, rows, key), allowMissingColumns=True)
