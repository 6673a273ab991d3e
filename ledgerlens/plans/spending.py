"""Spending analysis: per-account totals, spending categories and overdraft flags.

All per-account figures are hash aggregations on ``account_id`` with a
partial (map-side) step, so an account that carries a large share of the
postings - the bank's pooled clearing account carries a tenth - is reduced
on every executor before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.codes import CREDIT, DEBIT, OUTFLOW_TYPES, transaction_group
from ledgerlens.functions.demographics import month_text
from ledgerlens.functions.shape import conform
from ledgerlens.operators.joins import lookup
from ledgerlens.operators.ledger import current_ledger, shared_ledger
from ledgerlens.plans.sql import ACCOUNT_TOTALS_CTE, GROUP_CASE, with_ledger
from ledgerlens.sources.storage import publish_view
from ledgerlens.sources.tables import BankTables

ACCOUNT_SUMMARY_COLUMNS = ("account_id BIGINT, total_transactions BIGINT, total_inflows BIGINT, "
                           "total_outflows BIGINT, latest_balance DECIMAL(18,2), "
                           "min_balance DECIMAL(18,2)")


def _rounded_sum(condition) -> F.Column:
    """Sum of amounts where ``condition`` holds, 0 when empty, rounded half away from zero."""
    total = F.coalesce(F.sum(F.when(condition, F.col("amount")).otherwise(F.lit(0))), F.lit(0))
    return F.round(total, 0).cast("bigint")


def account_totals(ledger: DataFrame, latest: str = "highest") -> DataFrame:
    """Per-account posting count, rounded inflow and outflow, balance extremes.

    ``latest="highest"`` reports the highest balance ever held as
    ``latest_balance`` (the meaning the published summary has always had);
    ``latest="by_date"`` reports the balance on the account's last posting by
    date, then ``trans_id``.
    """
    if latest == "highest":
        latest_col = F.max("balance")
    elif latest == "by_date":
        latest_col = F.max_by("balance", F.struct("date", "trans_id"))
    else:
        raise ValueError(f"unknown latest={latest!r}")
    return (ledger.filter(F.col("account_id").isNotNull())
            .groupBy("account_id")
            .agg(F.count(F.lit(1)).alias("total_transactions"),
                 _rounded_sum(F.col("type") == CREDIT).alias("total_inflows"),
                 _rounded_sum(F.col("type") == DEBIT).alias("total_outflows"),
                 latest_col.alias("latest_balance"),
                 F.min("balance").alias("min_balance")))


def risk_category(min_balance: F.Column) -> F.Column:
    """``High Risk`` for an account ever overdrawn, else ``Normal``."""
    return F.when(min_balance < 0, "High Risk").otherwise("Normal")


def account_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per account: postings, rounded inflow and outflow, highest and lowest balance."""
    ledger = current_ledger(BankTables(spark, base).trans)
    return conform(account_totals(ledger), ACCOUNT_SUMMARY_COLUMNS)


def account_summary_latest_by_date(spark: SparkSession, base: str) -> DataFrame:
    """Account summary whose latest balance is the balance on the last posting."""
    ledger = current_ledger(BankTables(spark, base).trans)
    return conform(account_totals(ledger, latest="by_date"), ACCOUNT_SUMMARY_COLUMNS)


def transaction_groups(spark: SparkSession, base: str) -> DataFrame:
    """Each posting with its spending category."""
    ledger = current_ledger(BankTables(spark, base).trans)
    return conform(ledger.withColumn("transaction_group", transaction_group()),
                   "trans_id BIGINT, account_id BIGINT, transaction_group STRING")


def net_balance_change(spark: SparkSession, base: str) -> DataFrame:
    """Per account: rounded inflow minus rounded outflow."""
    totals = account_totals(current_ledger(BankTables(spark, base).trans))
    return conform(totals.withColumn("net_balance_change",
                                     F.col("total_inflows") - F.col("total_outflows")),
                   "account_id BIGINT, net_balance_change BIGINT")


def overdraft_risk(spark: SparkSession, base: str) -> DataFrame:
    """Per account: High Risk when it was ever overdrawn, else Normal."""
    totals = account_totals(current_ledger(BankTables(spark, base).trans))
    return conform(totals.withColumn("account_risk_category", risk_category(F.col("min_balance"))),
                   "account_id BIGINT, account_risk_category STRING")


def financial_summary(ledger: DataFrame) -> DataFrame:
    """Each posting with its category and its account's totals and overdraft flag.

    The totals are one row per account, looked up for each posting. A hot
    account's postings are spread over several partitions for that.
    """
    totals = account_totals(ledger)
    return (lookup(ledger, totals, "account_id", spread_by="trans_id", how="left")
            .select("trans_id", "account_id",
                    F.date_format("date", "yyyy-MM-dd").alias("date"),
                    "amount", "balance", "total_transactions", "total_inflows",
                    "total_outflows", "latest_balance",
                    transaction_group().alias("transaction_group"),
                    (F.col("total_inflows") - F.col("total_outflows")).alias("net_balance_change"),
                    risk_category(F.col("min_balance")).alias("account_risk_category")))


def customer_financial_summary(spark: SparkSession, base: str, ledger: DataFrame | None = None) -> DataFrame:
    """Postings with category and account figures, published as a view."""
    df = financial_summary(shared_ledger(BankTables(spark, base).trans) if ledger is None else ledger)
    return publish_view(conform(df, "trans_id BIGINT, account_id BIGINT, date STRING, "
                                    "amount DECIMAL(18,2), balance DECIMAL(18,2), "
                                    "total_transactions BIGINT, total_inflows BIGINT, "
                                    "total_outflows BIGINT, latest_balance DECIMAL(18,2), "
                                    "transaction_group STRING, net_balance_change BIGINT, "
                                    "account_risk_category STRING"),
                        "customer_financial_summary")


def overdraft_counts(ledger: DataFrame, threshold: int = 3) -> DataFrame:
    """Per account: negative-balance postings and whether there are ``threshold`` or more."""
    return (ledger.filter(F.col("account_id").isNotNull())
            .groupBy("account_id")
            .agg(F.count_if(F.col("balance") < 0).alias("negative_balance_rows"))
            .withColumn("frequent_overdraft", F.col("negative_balance_rows") >= threshold))


def frequent_overdrafts(spark: SparkSession, base: str, threshold: int = 3) -> DataFrame:
    """Per account: count of overdrawn postings and a flag for ``threshold`` or more."""
    df = overdraft_counts(current_ledger(BankTables(spark, base).trans), threshold)
    return conform(df, "account_id BIGINT, negative_balance_rows BIGINT, frequent_overdraft BOOLEAN")


def monthly_group_totals(spark: SparkSession, base: str) -> DataFrame:
    """Bank-wide monthly postings, amount and active accounts per spending category."""
    ledger = current_ledger(BankTables(spark, base).trans)
    df = (ledger.groupBy(month_text("date").alias("transaction_month"),
                         transaction_group().alias("transaction_group"))
          .agg(F.count(F.lit(1)).alias("postings"),
               F.coalesce(F.sum("amount"), F.lit(0)).alias("total_amount"),
               F.count_distinct("account_id").alias("accounts")))
    return conform(df, "transaction_month STRING, transaction_group STRING, postings BIGINT, "
                       "total_amount DECIMAL(28,2), accounts BIGINT")


def partner_bank_flows(spark: SparkSession, base: str) -> DataFrame:
    """Monthly transfer counts and volumes to and from each counterparty bank."""
    ledger = current_ledger(BankTables(spark, base).trans)
    zero = F.lit(0).cast("decimal(18,2)")
    df = (ledger.filter(F.col("partner_bank").isNotNull())
          .groupBy("partner_bank", month_text("date").alias("transaction_month"))
          .agg(F.count(F.lit(1)).alias("transfers"),
               F.coalesce(F.sum(F.when(F.col("type") == CREDIT, F.col("amount"))), zero).alias("amount_in"),
               F.coalesce(F.sum(F.when(F.col("type").isin(*OUTFLOW_TYPES), F.col("amount"))), zero)
               .alias("amount_out")))
    return conform(df, "partner_bank STRING, transaction_month STRING, transfers BIGINT, "
                       "amount_in DECIMAL(28,2), amount_out DECIMAL(28,2)")


def account_count(spark: SparkSession, base: str) -> DataFrame:
    """Number of accounts (non-NULL ids)."""
    df = BankTables(spark, base).account.agg(F.count("account_id").alias("account_count"))
    return conform(df, "account_count BIGINT")


# Reference SQL for the jobs above.
ACCOUNT_SUMMARY_SQL = with_ledger("SELECT * FROM totals", ACCOUNT_TOTALS_CTE)

ACCOUNT_SUMMARY_LATEST_BY_DATE_SQL = with_ledger("""
SELECT t.account_id, t.total_transactions, t.total_inflows, t.total_outflows,
       l.balance AS latest_balance, t.min_balance
FROM totals t
JOIN (SELECT account_id, balance,
             row_number() OVER (PARTITION BY account_id ORDER BY date DESC, trans_id DESC) AS rn
      FROM ledger WHERE account_id IS NOT NULL) l
  ON l.account_id = t.account_id AND l.rn = 1""", ACCOUNT_TOTALS_CTE)

TRANSACTION_GROUPS_SQL = with_ledger(
    f"SELECT trans_id, account_id, {GROUP_CASE} AS transaction_group FROM ledger")

NET_BALANCE_CHANGE_SQL = with_ledger(
    "SELECT account_id, total_inflows - total_outflows AS net_balance_change FROM totals",
    ACCOUNT_TOTALS_CTE)

OVERDRAFT_RISK_SQL = with_ledger(
    "SELECT account_id, CASE WHEN min_balance < 0 THEN 'High Risk' ELSE 'Normal' END "
    "AS account_risk_category FROM totals", ACCOUNT_TOTALS_CTE)

CUSTOMER_FINANCIAL_SUMMARY_SQL = with_ledger(f"""
SELECT l.trans_id, l.account_id, strftime(l.date, '%Y-%m-%d') AS date, l.amount, l.balance,
       t.total_transactions, t.total_inflows, t.total_outflows, t.latest_balance,
       {GROUP_CASE} AS transaction_group,
       t.total_inflows - t.total_outflows AS net_balance_change,
       CASE WHEN t.min_balance < 0 THEN 'High Risk' ELSE 'Normal' END AS account_risk_category
FROM ledger l LEFT JOIN totals t ON l.account_id = t.account_id""", ACCOUNT_TOTALS_CTE)

FREQUENT_OVERDRAFTS_SQL = with_ledger("""
SELECT account_id, count(*) FILTER (WHERE balance < 0) AS negative_balance_rows,
       count(*) FILTER (WHERE balance < 0) >= 3 AS frequent_overdraft
FROM ledger WHERE account_id IS NOT NULL GROUP BY account_id""")

MONTHLY_GROUP_TOTALS_SQL = with_ledger(f"""
SELECT strftime(date, '%Y-%m') AS transaction_month, {GROUP_CASE} AS transaction_group,
       count(*) AS postings, coalesce(sum(amount), 0) AS total_amount,
       count(DISTINCT account_id) AS accounts
FROM ledger GROUP BY ALL""")

PARTNER_BANK_FLOWS_SQL = with_ledger("""
SELECT partner_bank, strftime(date, '%Y-%m') AS transaction_month, count(*) AS transfers,
       coalesce(sum(amount) FILTER (WHERE type = 'PRIJEM'), 0) AS amount_in,
       coalesce(sum(amount) FILTER (WHERE type IN ('VYDAJ', 'VYBER')), 0) AS amount_out
FROM ledger WHERE partner_bank IS NOT NULL GROUP BY ALL""")

ACCOUNT_COUNT_SQL = "SELECT count(account_id) AS account_count FROM account"
