"""Movement of accounts between value segments from one year end to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.shape import conform
from ledgerlens.operators.ledger import current_ledger
from ledgerlens.operators.tiling import exact_ntile_within
from ledgerlens.plans.segments import corrected_segment
from ledgerlens.plans.sql import with_ledger
from ledgerlens.sources.storage import reliable_checkpoint
from ledgerlens.sources.tables import BankTables

NEW = "New"


def year_end_segments(ledger: DataFrame) -> DataFrame:
    """``account_id``, ``year`` and ``customer_segment`` at the end of every year with postings.

    Counts and highest balances cover all postings up to then, and thirds are cut anew for each year
    end over the accounts that have postings by then.
    """
    # A row per account and year from here on.
    yearly = reliable_checkpoint(
        ledger.where("account_id IS NOT NULL").groupBy("account_id", F.year("date").alias("posted"))
        .agg(F.count(F.lit(1)).alias("n"), F.max("balance").alias("highest")))
    years = F.broadcast(yearly.select(F.col("posted").alias("year")).distinct())
    in_order = Window.partitionBy("account_id").orderBy("posted")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = yearly.select("account_id", "posted", F.lead("posted").over(in_order).alias("next"),
                           F.sum("n").over(so_far).alias("n"), F.max("highest").over(so_far).alias("highest"))
    # An account's figures hold until its next year with postings.
    ends = states.join(years, (F.col("year") >= F.col("posted")) & (F.col("next").isNull() | (F.col("year") < F.col("next")))
                       ).select("account_id", "year", "n", "highest")
    tiled = exact_ntile_within(ends, "year", 3, [F.col("n"), F.col("account_id")], "frequency_tile")
    tiled = exact_ntile_within(tiled, "year", 3, [F.col("highest").asc_nulls_first(), F.col("account_id")], "balance_tile")
    return tiled.select("account_id", "year", corrected_segment().alias("customer_segment"))


def segment_migration(spark: SparkSession, base: str) -> DataFrame:
    """Accounts moving between segments per year, with their share of the segment they come from.

    Accounts without postings by the earlier year end come from ``New``. A year without any posting changes
    no segment, so the last year with postings stands for the year end before.
    """
    ends = year_end_segments(current_ledger(BankTables(spark, base).trans))
    before = F.lag("customer_segment").over(Window.partitionBy("account_id").orderBy("year"))
    moves = (ends.select("year", F.coalesce(before, F.lit(NEW)).alias("from_segment"), F.col("customer_segment").alias("to_segment"))
             .groupBy("year", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("accounts")))
    # At most 20 rows per year.
    first = F.min("year").over(Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    same_origin = Window.partitionBy("year", "from_segment")
    out = (moves.withColumn("_first", first).where(F.col("year") > F.col("_first"))
           .withColumn("share", F.col("accounts") / F.sum("accounts").over(same_origin)))
    return conform(out, "year INT, from_segment STRING, to_segment STRING, accounts BIGINT, share DOUBLE")


# Reference SQL for the job above.
SEGMENT_MIGRATION_SQL = with_ledger("""
SELECT c.year, coalesce(p.segment, 'New') AS from_segment, c.segment AS to_segment, count(*) AS accounts,
       count(*) / sum(count(*)) OVER (PARTITION BY c.year, coalesce(p.segment, 'New')) AS share
FROM labelled c LEFT JOIN labelled p ON p.account_id = c.account_id AND p.year = c.year - 1
WHERE c.year IN (SELECT year(date) FROM ledger WHERE account_id IS NOT NULL)
  AND c.year > (SELECT min(year(date)) FROM ledger WHERE account_id IS NOT NULL)
GROUP BY c.year, p.segment, c.segment""", """
year_ends AS (
    SELECT unnest(range(min(year(date)), max(year(date)) + 1)) AS year FROM ledger WHERE account_id IS NOT NULL
)""", """
labelled AS (
    SELECT year, account_id, CASE WHEN f = 1 AND b = 1 THEN 'At-Risk' WHEN f = 3 AND b = 3 THEN 'High-Value'
                                  WHEN f = 1 OR b = 1 THEN 'Low-Engagement' ELSE 'Regular' END AS segment
    FROM (SELECT y.year, l.account_id,
                 ntile(3) OVER (PARTITION BY y.year ORDER BY count(*), l.account_id) AS f,
                 ntile(3) OVER (PARTITION BY y.year ORDER BY max(l.balance) NULLS FIRST, l.account_id) AS b
          FROM year_ends y JOIN ledger l ON year(l.date) <= y.year
          WHERE l.account_id IS NOT NULL GROUP BY y.year, l.account_id)
)""")
