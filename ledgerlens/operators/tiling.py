"""Exact equal-count tiles (``NTILE``) and global row positions at any scale.

``ntile(k) OVER (ORDER BY ...)`` with no partition makes Spark move every row
into a single task. Here the same numbers are computed in parallel:

1. Range-partition the rows on the *whole* sort key, tie-breakers and NULL
   order included, so no value - not even a flood of NULLs - can pile up in
   one partition, and sort each partition.
2. Number the rows inside each partition and store the result in the shared
   checkpoint folder. The stored copy fixes the partition boundaries, so the
   counts taken next describe exactly the rows that are numbered.
3. Count rows per partition. Prefix sums over this table (one row per
   partition, a bounded size) give each partition's offset and the total N;
   it is broadcast back.
4. A row's position is its partition offset plus its place within the
   partition; the tile follows from the position, N and k by arithmetic.

Tiles follow the SQL rule: N rows are cut into k runs whose sizes differ by
at most one, earlier runs taking the extra rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.sources.storage import reliable_checkpoint

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def default_buckets(df: DataFrame) -> int:
    """Number of range partitions: the session's shuffle partition count."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def with_global_position(df: DataFrame, order: list[Column], name: str = "position",
                         total: str | None = None, buckets: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in the total order ``order``.

    ``order`` must be a total order (add tie-breakers until it is) for the
    positions to be reproducible. With ``total`` set, N is added as well.
    """
    nb = buckets or default_buckets(df)
    ranged = (df.repartitionByRange(nb, *order)
              .sortWithinPartitions(*order)
              .withColumn("_bucket", F.spark_partition_id())
              .withColumn("_seq", F.monotonically_increasing_id()))
    ranged = reliable_checkpoint(ranged)

    counts = ranged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding,
                                                      Window.unboundedFollowing)
    offsets = counts.select(
        "_bucket",
        F.coalesce(F.sum("_rows").over(running), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(everything).alias("_total"))

    within = F.col("_seq") - F.shiftleft(F.col("_bucket").cast("long"), _POSITION_BITS)
    out = (ranged.join(F.broadcast(offsets), "_bucket")
           .withColumn(name, F.col("_offset") + within + 1))
    if total:
        out = out.withColumn(total, F.col("_total"))
    return out.drop("_bucket", "_seq", "_offset", "_total")


def tile_of(position: Column | str, total: Column | str, k: int) -> Column:
    """Tile (1..k) of a 1-based position among ``total`` rows."""
    i = F.col(position) if isinstance(position, str) else position
    n = F.col(total) if isinstance(total, str) else total
    q = F.floor(n / k).cast("long")
    r = (n - q * k).cast("long")
    big = r * (q + 1)
    return F.when(i <= big, F.floor((i - 1) / (q + 1)) + 1) \
        .otherwise(r + F.floor((i - big - 1) / q) + 1).cast("int")


def exact_ntile(df: DataFrame, k: int, order: list[Column], name: str,
                buckets: int | None = None) -> DataFrame:
    """Add column ``name``: the tile of each row under ``NTILE(k) OVER (ORDER BY order)``."""
    pos = with_global_position(df, order, name="_pos", total="_n", buckets=buckets)
    return pos.withColumn(name, tile_of("_pos", "_n", k)).drop("_pos", "_n")


def exact_ntile_within(df: DataFrame, group: str, k: int, order: list[Column], name: str,
                       buckets: int | None = None) -> DataFrame:
    """Add column ``name``: each row's tile under ``NTILE(k) OVER (PARTITION BY group ORDER BY order)``.

    Meant for few groups of many rows each, such as years: one range partitioning serves all of
    them, and only a row per group (its first position and size) is sent to every task.
    """
    pos = with_global_position(df, [F.col(group), *order], name="_pos", buckets=buckets)
    sizes = pos.groupBy(group).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    return (pos.join(F.broadcast(sizes), group)
            .withColumn(name, tile_of(F.col("_pos") - F.col("_first") + 1, "_n", k)).drop("_pos", "_first", "_n"))
