"""Postings and loans prepared for review: unusual amounts, and what was known at a grant.

Both jobs look back a year from a given day. Sums over the days before are taken on totals per
account and day, so a busy account's window is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.codes import CREDIT, OUTFLOW_TYPES
from ledgerlens.functions.shape import conform
from ledgerlens.operators.joins import lookup
from ledgerlens.operators.ledger import clean_codes, shared_ledger
from ledgerlens.plans.sql import with_ledger
from ledgerlens.sources.tables import BankTables

LOOK_BACK_DAYS = 365
_MICROS_PER_DAY = 86_400_000_000


def beyond_habit(ledger: DataFrame, factor: int = 10, min_rows: int = 10) -> DataFrame:
    """Postings of at least ``factor`` times the account's mean amount over the year before.

    The mean covers earlier days only, in the same direction, and needs ``min_rows`` postings. Few days
    have a posting that large, so the days are picked on their largest amount before postings are joined.
    """
    direction = F.when(F.col("type") == CREDIT, "in").when(F.col("type").isin(*OUTFLOW_TYPES), "out")
    rows = (ledger.withColumn("direction", direction)
            .where("account_id IS NOT NULL AND amount IS NOT NULL AND direction IS NOT NULL"))
    year_before = (Window.partitionBy("account_id", "direction").orderBy(F.unix_date("date"))
                   .rangeBetween(-LOOK_BACK_DAYS, -1))
    exceeds = lambda amount: F.col(amount) * F.col("habit_rows") >= F.col("habit_total") * factor
    days = (rows.groupBy("account_id", "direction", "date")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"), F.max("amount").alias("largest"))
            .withColumn("habit_rows", F.sum("n").over(year_before))
            .withColumn("habit_total", F.sum("total").over(year_before))
            .where((F.col("habit_rows") >= min_rows) & (F.col("habit_total") > 0) & exceeds("largest"))
            .select("account_id", "direction", "date", "habit_rows", "habit_total"))
    return (rows.join(days, ["account_id", "direction", "date"]).where(exceeds("amount"))
            .withColumn("usual_amount", F.col("habit_total").cast("double") / F.col("habit_rows")))


def unusual_postings(spark: SparkSession, base: str) -> DataFrame:
    """Postings ten or more times larger than the account's habit, for fraud and risk review."""
    ledger = shared_ledger(BankTables(spark, base).trans, ("trans_id", "account_id", "date", "type", "amount"))
    return conform(beyond_habit(ledger), "trans_id BIGINT, account_id BIGINT, date DATE, direction STRING, "
                                         "amount DECIMAL(18,2), habit_rows BIGINT, usual_amount DOUBLE")


def known_at_grant(trans: DataFrame, loan: DataFrame) -> DataFrame:
    """Per loan, the account's postings of the year before, as they stood when the loan was granted.

    A version of a posting is the known one from its arrival until the next version arrives, even if that
    one moves the posting to another account. Arrivals and grant days are compared in UTC.
    """
    arrivals = Window.partitionBy("trans_id").orderBy("arrived")
    versions = (clean_codes(trans.select("trans_id", "account_id", "date", "type", "operation", "k_symbol", "amount",
                                         "balance", F.unix_micros("loaded_at").alias("arrived")))
                .withColumn("replaced", F.lead("arrived").over(arrivals))
                .where("account_id IS NOT NULL"))
    grants = loan.select("loan_id", "account_id", F.col("date").alias("grant_date"))
    granted = F.unix_date("grant_date").cast("long") * _MICROS_PER_DAY
    known = lookup(versions, grants, "account_id", "trans_id").where(
        (F.col("arrived") < granted) & (F.col("replaced").isNull() | (F.col("replaced") >= granted))
        & F.date_diff("grant_date", "date").between(1, LOOK_BACK_DAYS))
    amount_of = lambda *types: F.sum(F.when(F.col("type").isin(*types), F.col("amount")))
    return known.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("postings"), amount_of(CREDIT).alias("inflow"), amount_of(*OUTFLOW_TYPES).alias("outflow"),
        F.min("balance").alias("lowest_balance"), F.max_by("balance", F.struct("date", "trans_id")).alias("last_balance"))


def loan_decision_features(spark: SparkSession, base: str) -> DataFrame:
    """What the bank knew about the borrowing account when it granted each loan, with the outcome."""
    t = BankTables(spark, base)
    loans = t.loan.select("loan_id", "account_id", F.col("date").alias("grant_date"), F.upper(F.trim("status")).alias("status"))
    before = Window.partitionBy("account_id").orderBy("grant_date").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (loans.groupBy("account_id", "grant_date").agg(F.count(F.lit(1)).alias("n"))
               .select("account_id", "grant_date", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier_loans")))
    out = (loans.join(earlier, ["account_id", "grant_date"])
           .join(t.account.select("account_id", F.col("date").alias("opened")), "account_id", "left")
           .join(known_at_grant(t.trans, t.loan), "loan_id", "left")
           .withColumn("account_duration_days", F.date_diff("grant_date", "opened"))
           .withColumn("in_arrears", F.when(F.col("status").isin("B", "D"), True).when(F.col("status").isin("A", "C"), False))
           .fillna(0, ["postings", "inflow", "outflow"]))
    return conform(out, "loan_id BIGINT, account_id BIGINT, grant_date DATE, postings BIGINT, inflow DECIMAL(28,2), "
                        "outflow DECIMAL(28,2), lowest_balance DECIMAL(18,2), last_balance DECIMAL(18,2), "
                        "account_duration_days INT, earlier_loans BIGINT, in_arrears BOOLEAN")


# Reference SQL for the jobs above.
UNUSUAL_POSTINGS_SQL = with_ledger("""
SELECT r.trans_id, r.account_id, r.date, r.direction, r.amount, count(*) AS habit_rows,
       CAST(sum(h.amount) AS DOUBLE) / count(*) AS usual_amount
FROM directed r JOIN directed h
  ON h.account_id = r.account_id AND h.direction = r.direction AND r.date - h.date BETWEEN 1 AND 365
GROUP BY r.trans_id, r.account_id, r.date, r.direction, r.amount
HAVING count(*) >= 10 AND sum(h.amount) > 0 AND r.amount * count(*) >= 10 * sum(h.amount)""", """
directed AS (
    SELECT trans_id, account_id, date, amount, CASE type WHEN 'PRIJEM' THEN 'in' ELSE 'out' END AS direction
    FROM ledger
    WHERE account_id IS NOT NULL AND amount IS NOT NULL AND type IN ('PRIJEM', 'VYDAJ', 'VYBER')
)""")

LOAN_DECISION_FEATURES_SQL = """
WITH known AS (
    SELECT l.loan_id, l.account_id AS borrower, l.date AS grant_date, t.*
    FROM loan l JOIN trans t ON epoch_us(t.loaded_at) < epoch_us(CAST(l.date AS TIMESTAMP))
    QUALIFY row_number() OVER (PARTITION BY l.loan_id, t.trans_id ORDER BY t.loaded_at DESC) = 1
),
seen AS (
    SELECT loan_id, count(*) AS postings,
           sum(amount) FILTER (upper(trim(type)) = 'PRIJEM') AS inflow,
           sum(amount) FILTER (upper(trim(type)) IN ('VYDAJ', 'VYBER')) AS outflow,
           min(balance) AS lowest_balance, list(balance ORDER BY date DESC, trans_id DESC)[1] AS last_balance
    FROM known WHERE account_id = borrower AND grant_date - date BETWEEN 1 AND 365
    GROUP BY loan_id
)
SELECT l.loan_id, l.account_id, l.date, coalesce(s.postings, 0), coalesce(s.inflow, 0), coalesce(s.outflow, 0),
       s.lowest_balance, s.last_balance, CAST(l.date - a.date AS INT),
       (SELECT count(*) FROM loan e WHERE e.account_id = l.account_id AND e.date < l.date),
       CASE WHEN upper(trim(l.status)) IN ('B', 'D') THEN true WHEN upper(trim(l.status)) IN ('A', 'C') THEN false END
FROM loan l LEFT JOIN seen s ON s.loan_id = l.loan_id LEFT JOIN account a ON a.account_id = l.account_id"""
