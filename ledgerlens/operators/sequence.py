"""Row-order computations within an account that stay balanced under skew.

Looking at "the previous posting" of an account, or keeping a running count
along its postings, is naturally a window partitioned by account. That puts
all postings of one account in one task, and a single account (the pooled
clearing account) may carry a large share of the ledger.

The functions here split each account's sequence into buckets - by default
its posting days - and work in two levels:

* inside a bucket, an ordinary window partitioned by ``(account, bucket)``;
* across buckets, a small per-bucket summary (the last few rows, a count)
  carried forward by a window over the account's buckets. An account has at
  most one bucket per posting day, so this second window is bounded by the
  length of the posting calendar, not by the number of postings.

The results equal those of the plain account-partitioned window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order_cols(order: tuple[str, ...]) -> list[Column]:
    return [F.col(c).asc() for c in order]


def with_previous(df: DataFrame, cols: list[str], n: int = 1, part: str = "account_id",
                  bucket: str = "date", order: tuple[str, ...] = ("date", "trans_id")) -> DataFrame:
    """Add ``prev{k}_{col}`` for ``k = 1..n``: the value ``k`` rows earlier in ``part``.

    Rows are ordered by ``order`` (which must start with ``bucket`` and be a
    total order within ``part``). Also adds ``prev_rows``: how many earlier
    rows exist, capped at ``n``.
    """
    in_bucket = Window.partitionBy(part, bucket).orderBy(*_order_cols(order))
    whole_bucket = Window.partitionBy(part, bucket)
    staged = (df.withColumn("_rn", F.row_number().over(in_bucket))
              .withColumn("_cnt", F.count(F.lit(1)).over(whole_bucket)))
    for k in range(1, n + 1):
        for c in cols:
            staged = staged.withColumn(f"_lag{k}_{c}", F.lag(c, k).over(in_bucket))

    # Last n rows of each bucket, ordered; at most n elements per bucket.
    tail_fields = list(order) + [c for c in cols if c not in order]
    tails = (staged.filter(F.col("_rn") > F.col("_cnt") - n)
             .groupBy(part, bucket)
             .agg(F.sort_array(F.collect_list(F.struct(*tail_fields))).alias("_tail")))
    # The n buckets before this one hold at least n rows between them.
    before = Window.partitionBy(part).orderBy(bucket).rowsBetween(-n, -1)
    carried = F.sort_array(F.flatten(F.collect_list("_tail").over(before)))
    carries = tails.select(part, bucket, carried.alias("_carry")).select(
        part, bucket,
        F.slice("_carry", F.greatest(F.size("_carry") - n + 1, F.lit(1)), n).alias("_carry"))

    out = staged.join(carries, [part, bucket], "left")
    rn = F.col("_rn")
    for k in range(1, n + 1):
        for c in cols:
            from_carry = F.try_element_at(F.col("_carry"), -(F.lit(k) - rn + 1)).getField(c)
            out = out.withColumn(f"prev{k}_{c}",
                                 F.when(rn > k, F.col(f"_lag{k}_{c}")).otherwise(from_carry))
    out = out.withColumn("prev_rows",
                         F.least(F.lit(n), rn - 1 + F.coalesce(F.size("_carry"), F.lit(0))))
    drop = ["_rn", "_cnt", "_carry"] + [f"_lag{k}_{c}" for k in range(1, n + 1) for c in cols]
    return out.drop(*drop)


def with_running_sum(df: DataFrame, value: str, name: str, part: str = "account_id",
                     bucket: str = "date", order: tuple[str, ...] = ("date", "trans_id")) -> DataFrame:
    """Add ``name``: the sum of ``value`` over this and all earlier rows of ``part``."""
    in_bucket = (Window.partitionBy(part, bucket).orderBy(*_order_cols(order))
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = df.groupBy(part, bucket).agg(F.sum(value).alias("_bucket_total"))
    earlier = (Window.partitionBy(part).orderBy(bucket)
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(part, bucket,
                            F.coalesce(F.sum("_bucket_total").over(earlier), F.lit(0))
                            .alias("_offset"))
    return (df.withColumn("_inside", F.sum(value).over(in_bucket))
            .join(offsets, [part, bucket], "left")
            .withColumn(name, F.col("_offset") + F.col("_inside"))
            .drop("_inside", "_offset"))
