"""Loan risk grading: thirds of loan size and balance, payment levels, the matrix.

The published grading pairs every account with its postings and each posting
with the account's loans, takes descending thirds of loan amount and of
balance over all those rows, grades each row with a 27-cell matrix and keeps
per account the alphabetically greatest label. Descending thirds make a small
loan with a high balance the riskiest and the alphabetical reduction lets
``High Risk`` lose to ``Low Risk``; :func:`loan_risk_by_severity` and
:func:`corrected_loan_risk_profile` give the readings the labels suggest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.codes import (RISK_SEVERITY, payment_risk_level, risk_label,
                                        severity_label, severity_rank)
from ledgerlens.functions.shape import conform
from ledgerlens.operators.joins import keep_unmatched, lookup, without_rows
from ledgerlens.operators.ledger import current_ledger
from ledgerlens.operators.selection import By, with_tiles
from ledgerlens.plans.profile import monthly_inflow
from ledgerlens.plans.sql import with_ledger
from ledgerlens.sources.storage import publish_view
from ledgerlens.sources.tables import BankTables

RISK_COLUMNS = "account_id BIGINT, overall_risk STRING"
_ALPHABETICAL = tuple(sorted(RISK_SEVERITY))


def loan_rows(account: DataFrame, ledger: DataFrame, loan: DataFrame) -> DataFrame:
    """Accounts x their postings x the loans of the posting's account.

    An account without postings gives one row with NULL posting and loan;
    its loans are lost, as in the published grading.
    """
    postings = ledger.select("account_id", "trans_id", "balance")
    accounts = account.select("account_id")
    # Accounts and loans are joined first: the postings then need one join only.
    loans = accounts.join(loan.select("account_id", "loan_id", "amount", "status"), "account_id", "left")
    return lookup(postings, loans, "account_id", spread_by="trans_id").unionByName(
        without_rows(accounts, postings, "account_id"), allowMissingColumns=True)


def risk_factors(account: DataFrame, ledger: DataFrame, loan: DataFrame, feed: DataFrame | None = None) -> DataFrame:
    """Rows of :func:`loan_rows` with descending thirds and the payment level.

    The first guess at the cuts may come from the raw ``feed``.
    """
    ties = [By(name, nulls_last=True) for name in ("account_id", "trans_id", "loan_id")]
    tiled = with_tiles(loan_rows(account, ledger, loan), 3, {
        "loan_weight": [By("amount", descending=True), *ties],
        "balance_weight": [By("balance", descending=True), *ties],
    }, like=None if feed is None else loan_rows(account, feed, loan))
    return tiled.withColumn("payment_risk_level", payment_risk_level("status"))


def loan_risk_factors(spark: SparkSession, base: str) -> DataFrame:
    """Per account-posting-loan row: descending thirds of loan size and balance, payment level."""
    t = BankTables(spark, base)
    df = risk_factors(t.account, current_ledger(t.trans), t.loan, t.trans)
    return conform(df, "account_id BIGINT, trans_id BIGINT, loan_id BIGINT, amount DECIMAL(18,2), "
                       "loan_weight INT, balance_weight INT, payment_risk_level STRING")


def _labelled(factors: DataFrame) -> DataFrame:
    return factors.withColumn("label", risk_label("loan_weight", "balance_weight",
                                                  "payment_risk_level"))


def _rank_of(label: F.Column, order: tuple[str, ...]) -> F.Column:
    expr = None
    for i, name in enumerate(order):
        expr = F.when(label == name, i) if expr is None else expr.when(label == name, i)
    return expr


def _label_of(rank: F.Column, order: tuple[str, ...]) -> F.Column:
    expr = None
    for i, name in enumerate(order):
        expr = F.when(rank == i, name) if expr is None else expr.when(rank == i, name)
    return expr


def reduce_alphabetical(labelled: DataFrame) -> DataFrame:
    """Per account, the alphabetically greatest label.

    Reduced as an integer so the aggregation stays a hash aggregation with a
    map-side step (a string maximum plans as a sort aggregation).
    """
    return (labelled.groupBy("account_id")
            .agg(F.max(_rank_of(F.col("label"), _ALPHABETICAL)).alias("_r"))
            .select("account_id", _label_of(F.col("_r"), _ALPHABETICAL).alias("overall_risk")))


def reduce_severity(labelled: DataFrame) -> DataFrame:
    """Per account, the most severe label."""
    return (labelled.groupBy("account_id")
            .agg(F.max(severity_rank("label")).alias("_r"))
            .select("account_id", severity_label("_r").alias("overall_risk")))


def loan_risk_profile(spark: SparkSession, base: str, ledger: DataFrame | None = None) -> DataFrame:
    """Every account's loan risk from the matrix, reduced alphabetically; published as a view."""
    t = BankTables(spark, base)
    factors = (risk_factors(t.account, current_ledger(t.trans), t.loan, t.trans) if ledger is None
               else risk_factors(t.account, ledger, t.loan))
    df = reduce_alphabetical(_labelled(factors))
    return publish_view(conform(df, RISK_COLUMNS), "loan_risk_profile")


def loan_risk_by_severity(spark: SparkSession, base: str) -> DataFrame:
    """Every account's loan risk from the matrix, reduced to the most severe label."""
    t = BankTables(spark, base)
    df = reduce_severity(_labelled(risk_factors(t.account, current_ledger(t.trans), t.loan, t.trans)))
    return conform(df, RISK_COLUMNS)


def corrected_risk_rows(account: DataFrame, ledger: DataFrame, loan: DataFrame) -> DataFrame:
    """Borrowers' rows with ascending thirds: big loans and low balances score worst."""
    loans = (loan.join(account.select("account_id"), "account_id")
             .select("account_id", "loan_id", "amount", "status"))
    postings = ledger.select("account_id", "trans_id", "balance")
    rows = keep_unmatched(loans, postings, "account_id", spread_by="trans_id")
    ties = [By("account_id"), By("loan_id"), By("trans_id")]
    tiled = with_tiles(rows, 3, {"loan_weight": [By("amount"), *ties], "balance_weight": [By("balance"), *ties]})
    return _labelled(tiled.withColumn("payment_risk_level", payment_risk_level("status")))


def corrected_loan_risk_profile(spark: SparkSession, base: str) -> DataFrame:
    """Loan risk of borrowers only, with ascending thirds and severity reduction."""
    t = BankTables(spark, base)
    df = reduce_severity(corrected_risk_rows(t.account, current_ledger(t.trans), t.loan))
    return conform(df, RISK_COLUMNS)


def loan_portfolio_by_district(spark: SparkSession, base: str) -> DataFrame:
    """Loan counts, principal and mean duration per borrower district and status."""
    t = BankTables(spark, base)
    df = (t.loan.join(t.account.select("account_id", "district_id"), "account_id", "left")
          .groupBy("district_id", F.upper(F.trim("status")).alias("status"))
          .agg(F.count(F.lit(1)).alias("loans"),
               F.sum("amount").alias("total_principal"),
               F.avg("duration").alias("mean_duration")))
    return conform(df, "district_id INT, status STRING, loans BIGINT, "
                       "total_principal DECIMAL(28,2), mean_duration DOUBLE")


def loan_arrears_by_cohort(spark: SparkSession, base: str) -> DataFrame:
    """Loans in arrears by grant year and term, to follow portfolio quality over time.

    A loan is labelled when its status (trimmed, upper-cased) is A, B, C or
    D, and in arrears when it is B (finished unpaid) or D (running in
    arrears). ``arrears_share`` is the arrears count over the labelled loans
    of the cohort, NULL when it has none. One grouped aggregation of the
    loan table, combined map-side, with one row per (year, term) present.
    """
    loan = BankTables(spark, base).loan
    status = F.upper(F.trim("status"))
    labelled = F.count_if(status.isin("A", "B", "C", "D"))
    arrears = F.count_if(status.isin("B", "D"))
    df = (loan.groupBy(F.year("date").alias("grant_year"), "duration")
          .agg(F.count(F.lit(1)).alias("loans"), labelled.alias("labelled_loans"),
               arrears.alias("in_arrears"), F.sum("amount").alias("total_principal"))
          .withColumn("arrears_share", F.try_divide(F.col("in_arrears").cast("double"),
                                                    F.col("labelled_loans").cast("double"))))
    return conform(df, "grant_year INT, duration INT, loans BIGINT, labelled_loans BIGINT, "
                       "in_arrears BIGINT, arrears_share DOUBLE, total_principal DECIMAL(28,2)")


def loan_affordability(spark: SparkSession, base: str) -> DataFrame:
    """Each loan's monthly instalment against its account's mean monthly income."""
    t = BankTables(spark, base)
    income = monthly_inflow(current_ledger(t.trans))
    df = (t.loan.select("loan_id", "account_id", "payments")
          .join(income, "account_id", "left")
          .withColumn("active_months", F.coalesce("active_months", F.lit(0)))
          .withColumn("mean_monthly_inflow",
                      F.when(F.col("active_months") > 0,
                             F.col("inflow").cast("double") / F.col("active_months")))
          .withColumn("payment_to_inflow",
                      F.when(F.col("mean_monthly_inflow") != 0,
                             F.col("payments").cast("double") / F.col("mean_monthly_inflow"))))
    return conform(df, "loan_id BIGINT, account_id BIGINT, payments DECIMAL(18,2), "
                       "active_months BIGINT, mean_monthly_inflow DOUBLE, payment_to_inflow DOUBLE")


# Reference SQL for the jobs above.
_MATRIX = """CASE
        WHEN loan_weight = 3 AND balance_weight = 1 AND lvl = 'High Risk' THEN 'Very High Risk'
        WHEN loan_weight = 3 AND balance_weight = 1 THEN (CASE WHEN lvl IS NULL THEN 'Low Risk' ELSE 'High Risk' END)
        WHEN loan_weight = 3 AND balance_weight = 2 AND lvl = 'High Risk' THEN 'High Risk'
        WHEN loan_weight = 3 AND balance_weight = 2 AND lvl IS NOT NULL THEN 'Medium Risk'
        WHEN loan_weight = 3 AND balance_weight = 3 AND lvl = 'High Risk' THEN 'Medium Risk'
        WHEN loan_weight = 2 AND balance_weight = 1 AND lvl = 'High Risk' THEN 'High Risk'
        WHEN loan_weight = 2 AND balance_weight = 1 AND lvl IS NOT NULL THEN 'Medium Risk'
        WHEN loan_weight = 2 AND balance_weight IN (2, 3) AND lvl = 'High Risk' THEN 'Medium Risk'
        WHEN loan_weight = 1 AND balance_weight = 1 AND lvl = 'High Risk' THEN 'Medium Risk'
        ELSE 'Low Risk' END"""

_FACTORS = """
base_rows AS (
    SELECT a.account_id, t.trans_id, t.balance, l.loan_id, l.amount, l.status
    FROM account a
    LEFT JOIN ledger t ON a.account_id = t.account_id
    LEFT JOIN loan l ON t.account_id = l.account_id
),
factors AS (
    SELECT account_id, trans_id, loan_id, amount,
           ntile(3) OVER (ORDER BY amount DESC NULLS LAST, account_id NULLS LAST, trans_id NULLS LAST,
                          loan_id NULLS LAST) AS loan_weight,
           ntile(3) OVER (ORDER BY balance DESC NULLS LAST, account_id NULLS LAST, trans_id NULLS LAST,
                          loan_id NULLS LAST) AS balance_weight,
           CASE WHEN upper(trim(status)) IN ('A', 'C') THEN 'Low Risk'
                WHEN upper(trim(status)) = 'B' THEN 'Medium Risk'
                WHEN upper(trim(status)) = 'D' THEN 'High Risk' END AS payment_risk_level
    FROM base_rows
),
labelled AS (
    SELECT account_id, """ + _MATRIX.replace("lvl", "payment_risk_level") + """ AS label FROM factors
)"""

LOAN_RISK_FACTORS_SQL = with_ledger("SELECT * FROM factors", _FACTORS)

LOAN_RISK_PROFILE_SQL = with_ledger(
    "SELECT account_id, max(label) AS overall_risk FROM labelled GROUP BY account_id", _FACTORS)

LOAN_RISK_BY_SEVERITY_SQL = with_ledger("""
SELECT account_id,
       CASE max(CASE label WHEN 'Low Risk' THEN 0 WHEN 'Medium Risk' THEN 1
                           WHEN 'High Risk' THEN 2 ELSE 3 END)
            WHEN 0 THEN 'Low Risk' WHEN 1 THEN 'Medium Risk' WHEN 2 THEN 'High Risk'
            ELSE 'Very High Risk' END AS overall_risk
FROM labelled GROUP BY account_id""", _FACTORS)

CORRECTED_LOAN_RISK_PROFILE_SQL = with_ledger("""
SELECT account_id,
       CASE max(CASE label WHEN 'Low Risk' THEN 0 WHEN 'Medium Risk' THEN 1
                           WHEN 'High Risk' THEN 2 ELSE 3 END)
            WHEN 0 THEN 'Low Risk' WHEN 1 THEN 'Medium Risk' WHEN 2 THEN 'High Risk'
            ELSE 'Very High Risk' END AS overall_risk
FROM (SELECT account_id, """ + _MATRIX.replace("lvl", "payment_risk_level") + """ AS label
      FROM (SELECT account_id,
                   ntile(3) OVER (ORDER BY amount, account_id, loan_id, trans_id) AS loan_weight,
                   ntile(3) OVER (ORDER BY balance ASC NULLS FIRST, account_id, loan_id, trans_id)
                       AS balance_weight,
                   CASE WHEN upper(trim(status)) IN ('A', 'C') THEN 'Low Risk'
                        WHEN upper(trim(status)) = 'B' THEN 'Medium Risk'
                        WHEN upper(trim(status)) = 'D' THEN 'High Risk' END AS payment_risk_level
            FROM (SELECT l.account_id, l.loan_id, l.amount, l.status, t.trans_id, t.balance
                  FROM loan l JOIN account a ON a.account_id = l.account_id
                  LEFT JOIN ledger t ON t.account_id = l.account_id)))
GROUP BY account_id""")

LOAN_PORTFOLIO_BY_DISTRICT_SQL = """
SELECT a.district_id, upper(trim(l.status)) AS status, count(*) AS loans,
       sum(l.amount) AS total_principal, avg(l.duration) AS mean_duration
FROM loan l LEFT JOIN account a ON a.account_id = l.account_id
GROUP BY ALL"""

LOAN_ARREARS_BY_COHORT_SQL = """
SELECT CAST(year(date) AS INT) AS grant_year, duration, count(*) AS loans,
       count(*) FILTER (WHERE upper(trim(status)) IN ('A', 'B', 'C', 'D')) AS labelled_loans,
       count(*) FILTER (WHERE upper(trim(status)) IN ('B', 'D')) AS in_arrears,
       CAST(count(*) FILTER (WHERE upper(trim(status)) IN ('B', 'D')) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE upper(trim(status)) IN ('A', 'B', 'C', 'D')), 0) AS arrears_share,
       sum(amount) AS total_principal
FROM loan GROUP BY ALL"""

LOAN_AFFORDABILITY_SQL = with_ledger("""
SELECT l.loan_id, l.account_id, l.payments, coalesce(m.active_months, 0) AS active_months,
       CAST(m.inflow AS DOUBLE) / m.active_months AS mean_monthly_inflow,
       CAST(l.payments AS DOUBLE) / nullif(CAST(m.inflow AS DOUBLE) / m.active_months, 0)
           AS payment_to_inflow
FROM loan l
LEFT JOIN (SELECT account_id, count(DISTINCT strftime(date, '%Y-%m')) AS active_months,
                  coalesce(sum(amount) FILTER (WHERE type = 'PRIJEM'), 0) AS inflow
           FROM ledger WHERE account_id IS NOT NULL GROUP BY account_id) m
  ON m.account_id = l.account_id""")
