"""Approximate answers that trade a bounded error for a much cheaper plan.

* Distinct active accounts per month use HyperLogLog++ sketches
  (``approx_count_distinct``): each task keeps a fixed-size sketch per month
  and only the sketches are shuffled, never the account ids.
* Balance cut points and amount quantiles use Greenwald-Khanna summaries
  (``percentile_approx``): mergeable, fixed-size, rank error at most
  ``1 / accuracy`` of the group size, and the answer is always a value that
  occurs in the data.
* Heavy accounts are counted exactly with a partial (map-side) aggregation,
  which already bounds the shuffle to one row per account and task. The
  per-account counts are stored once; their total (a single number) sets the
  threshold and only the accounts over it are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.codes import transaction_group
from ledgerlens.functions.demographics import month_text
from ledgerlens.functions.shape import conform
from ledgerlens.operators.ledger import current_ledger
from ledgerlens.sources.storage import reliable_checkpoint
from ledgerlens.sources.tables import BankTables

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Greenwald-Khanna accuracy: rank error at most 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 1000


def approx_monthly_active_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct accounts posting in each calendar month.

    Read from the raw feed: copies and corrections repeat an account within
    its month, which a distinct count ignores, so no deduplication is needed.
    """
    trans = BankTables(spark, base).trans
    df = (trans.filter(F.col("account_id").isNotNull())
          .groupBy(month_text("date").alias("transaction_month"))
          .agg(F.approx_count_distinct("account_id", DISTINCT_RSD).alias("active_accounts")))
    return conform(df, "transaction_month STRING, active_accounts BIGINT")


def approx_balance_tertile_cuts(spark: SparkSession, base: str) -> DataFrame:
    """Balances near the one-third and two-thirds ranks of all ledger balances."""
    ledger = current_ledger(BankTables(spark, base).trans)
    cuts = F.percentile_approx("balance", [1 / 3, 2 / 3], QUANTILE_ACCURACY)
    df = (ledger.agg(F.count("balance").alias("n_balances"), cuts.alias("_cuts"))
          .select("n_balances", F.col("_cuts")[0].alias("cut_low"), F.col("_cuts")[1].alias("cut_high")))
    return conform(df, "n_balances BIGINT, cut_low DECIMAL(18,2), cut_high DECIMAL(18,2)")


def approx_amount_quantiles_by_group(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of amounts per spending category."""
    ledger = current_ledger(BankTables(spark, base).trans)
    q = F.percentile_approx("amount", [0.5, 0.9], QUANTILE_ACCURACY)
    df = (ledger.filter(F.col("amount").isNotNull())
          .groupBy(transaction_group().alias("transaction_group"))
          .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
          .select("transaction_group", "n", F.col("_q")[0].alias("median_amount"),
                  F.col("_q")[1].alias("p90_amount")))
    return conform(df, "transaction_group STRING, n BIGINT, median_amount DECIMAL(18,2), "
                       "p90_amount DECIMAL(18,2)")


def heavy_accounts(ledger: DataFrame, share: float = 0.01) -> DataFrame:
    """Accounts holding at least ``share`` of all ledger rows, with their row counts."""
    counts = reliable_checkpoint(
        ledger.groupBy("account_id").agg(F.count(F.lit(1)).alias("est_rows")))
    total = counts.agg(F.sum("est_rows")).first()[0] or 0
    return counts.filter(F.col("account_id").isNotNull() & (F.col("est_rows") >= total * share))


def approx_heavy_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Accounts that carry at least one percent of all postings."""
    ledger = current_ledger(BankTables(spark, base).trans).select("account_id")
    return conform(heavy_accounts(ledger), "account_id BIGINT, est_rows BIGINT")
