"""Marketing flags per account: high-value, low-risk borrower, frequent spender, infrequent user.

Every flag is read off descending thirds taken over all accounts of the
register (accounts that never posted included, NULL measures last, ties by
``account_id``). The per-account measures are hash aggregations with a
map-side step; the thirds are exact ``NTILE(3)`` numbers by
:mod:`ledgerlens.operators.selection`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.codes import OUTFLOW_TYPES
from ledgerlens.functions.shape import conform
from ledgerlens.operators.ledger import shared_ledger
from ledgerlens.operators.selection import By, with_tiles
from ledgerlens.plans.risk import _labelled, reduce_severity, risk_factors
from ledgerlens.plans.sql import with_ledger
from ledgerlens.plans.trends import lifetime_value
from ledgerlens.sources.storage import reliable_checkpoint
from ledgerlens.sources.tables import BankTables

MARKETING_COLUMNS = ("account_id BIGINT, high_value BOOLEAN, low_risk_borrower BOOLEAN, "
                     "frequent_spender BOOLEAN, infrequent_user BOOLEAN")


def account_measures(account: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per account of the register: postings, outflow count and mean, mean yearly value.

    Accounts without postings get 0 counts and NULL means.
    """
    is_out = F.col("type").isin(*OUTFLOW_TYPES)
    per_account = (ledger.filter(F.col("account_id").isNotNull())
                   .groupBy("account_id")
                   .agg(F.count(F.lit(1)).alias("frequency"),
                        F.count_if(is_out).alias("outflow_count"),
                        # The exact sum is divided once, so equal means are equal numbers.
                        (F.sum(F.when(is_out, F.col("amount"))).cast("double")
                         / F.count(F.when(is_out, F.col("amount")))).alias("outflow_mean")))
    value = (lifetime_value(account, ledger)
             .groupBy("account_id")
             .agg(F.avg("estimated_five_yrs_revenue").alias("value")))
    return (account.select("account_id")
            .join(per_account, "account_id", "left")
            .join(value, "account_id", "left")
            .withColumn("has_rows", F.col("frequency").isNotNull())
            .withColumn("frequency", F.coalesce("frequency", F.lit(0)))
            .withColumn("outflow_count", F.coalesce("outflow_count", F.lit(0))))


def marketing_flags(account: DataFrame, ledger: DataFrame, loan: DataFrame) -> DataFrame:
    """The four flags per account of the register."""
    def desc(c: str) -> list:
        return [By(c, descending=True), By("account_id")]

    tiled = with_tiles(reliable_checkpoint(account_measures(account, ledger)), 3, {
        "value_tile": desc("value"),
        "frequency_tile": desc("frequency"),
        "outflow_count_tile": desc("outflow_count"),
        "outflow_mean_tile": desc("outflow_mean"),
    })
    low_risk = (reduce_severity(_labelled(risk_factors(account, ledger, loan)))
                .filter(F.col("overall_risk") == "Low Risk")
                .select("account_id"))
    borrowers = loan.select("account_id").filter(F.col("account_id").isNotNull()).distinct()
    low_risk_borrowers = low_risk.join(borrowers, "account_id").withColumn("_low", F.lit(True))
    return (tiled.join(low_risk_borrowers, "account_id", "left")
            .select("account_id",
                    ((F.col("value_tile") == 1) & (F.col("frequency_tile") == 1)).alias("high_value"),
                    F.coalesce(F.col("_low"), F.lit(False)).alias("low_risk_borrower"),
                    ((F.col("outflow_count_tile") == 1) & (F.col("outflow_mean_tile") == 2))
                    .alias("frequent_spender"),
                    ((F.col("frequency_tile") == 3) | ~F.col("has_rows")).alias("infrequent_user")))


def marketing_segments(spark: SparkSession, base: str) -> DataFrame:
    """Four marketing flags per account of the register."""
    t = BankTables(spark, base)
    return conform(marketing_flags(t.account, shared_ledger(t.trans), t.loan), MARKETING_COLUMNS)


# Reference SQL for the job above.
MARKETING_SEGMENTS_SQL = with_ledger("""
SELECT account_id,
       value_tile = 1 AND frequency_tile = 1 AS high_value,
       coalesce(low_risk_borrower, false) AS low_risk_borrower,
       outflow_count_tile = 1 AND outflow_mean_tile = 2 AS frequent_spender,
       frequency_tile = 3 OR frequency = 0 AS infrequent_user
FROM (
    SELECT m.*,
           ntile(3) OVER (ORDER BY value DESC NULLS LAST, account_id) AS value_tile,
           ntile(3) OVER (ORDER BY frequency DESC NULLS LAST, account_id) AS frequency_tile,
           ntile(3) OVER (ORDER BY outflow_count DESC NULLS LAST, account_id) AS outflow_count_tile,
           ntile(3) OVER (ORDER BY outflow_mean DESC NULLS LAST, account_id) AS outflow_mean_tile,
           r.low_risk_borrower
    FROM measures m LEFT JOIN risk r USING (account_id)
)""", """
measures AS (
    SELECT a.account_id, count(l.trans_id) AS frequency,
           count(l.trans_id) FILTER (WHERE l.type IN ('VYDAJ', 'VYBER')) AS outflow_count,
           avg(CAST(l.amount AS DOUBLE)) FILTER (WHERE l.type IN ('VYDAJ', 'VYBER')) AS outflow_mean,
           (SELECT avg(CAST(s AS DOUBLE) * n * 5 / na)
            FROM (SELECT sum(amount) AS s, count(*) AS n, count(amount) AS na
                  FROM ledger y WHERE y.account_id = a.account_id
                  GROUP BY strftime(y.date, '%Y'))) AS value
    FROM account a LEFT JOIN ledger l ON l.account_id = a.account_id
    GROUP BY a.account_id
),
base_rows AS (
    SELECT a.account_id, t.trans_id, t.balance, l.loan_id, l.amount, l.status
    FROM account a
    LEFT JOIN ledger t ON a.account_id = t.account_id
    LEFT JOIN loan l ON t.account_id = l.account_id
),
factors AS (
    SELECT account_id,
           ntile(3) OVER (ORDER BY amount DESC NULLS LAST, account_id NULLS LAST, trans_id NULLS LAST,
                          loan_id NULLS LAST) AS loan_weight,
           ntile(3) OVER (ORDER BY balance DESC NULLS LAST, account_id NULLS LAST, trans_id NULLS LAST,
                          loan_id NULLS LAST) AS balance_weight,
           CASE WHEN upper(trim(status)) IN ('A', 'C') THEN 'Low Risk'
                WHEN upper(trim(status)) = 'B' THEN 'Medium Risk'
                WHEN upper(trim(status)) = 'D' THEN 'High Risk' END AS payment_risk_level
    FROM base_rows
),
risk AS (
    SELECT account_id,
           bool_and(CASE
               WHEN loan_weight = 3 AND balance_weight = 1 AND payment_risk_level IS NOT NULL THEN false
               WHEN loan_weight = 3 AND balance_weight = 2 AND payment_risk_level IS NOT NULL THEN false
               WHEN loan_weight = 3 AND balance_weight = 3 AND payment_risk_level = 'High Risk' THEN false
               WHEN loan_weight = 2 AND balance_weight = 1 AND payment_risk_level IS NOT NULL THEN false
               WHEN loan_weight = 2 AND balance_weight IN (2, 3) AND payment_risk_level = 'High Risk' THEN false
               WHEN loan_weight = 1 AND balance_weight = 1 AND payment_risk_level = 'High Risk' THEN false
               ELSE true END)
           AND account_id IN (SELECT account_id FROM loan) AS low_risk_borrower
    FROM factors GROUP BY account_id
)""")
