"""One wide row per account: duration, totals, segment, loan risk, activity and owner.

Each part is computed once by the job that owns it and joined on
``account_id``. All parts are one row per account, so the joins are
key-to-key joins without fan-out, and the ledger is read and reduced once
(the shared ledger subtree is planned once and reused by Spark).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.demographics import as_date
from ledgerlens.functions.shape import conform
from ledgerlens.operators.ledger import shared_ledger
from ledgerlens.plans.profile import decode_clients
from ledgerlens.plans.risk import _labelled, reduce_alphabetical, risk_factors
from ledgerlens.plans.segments import segments
from ledgerlens.plans.spending import account_totals
from ledgerlens.plans.sql import ACCOUNT_TOTALS_CTE, BIRTH_CTE, with_ledger
from ledgerlens.sources.storage import fresh_path, publish_view, write_table
from ledgerlens.sources.tables import BankTables

AS_OF = "2025-06-30"
ACCOUNT_360_COLUMNS = ("account_id BIGINT, district_name STRING, account_duration_days INT, "
                       "total_transactions BIGINT, total_inflows BIGINT, total_outflows BIGINT, "
                       "min_balance DECIMAL(18,2), customer_segment STRING, overall_risk STRING, "
                       "active_status STRING, owner_client_id BIGINT")
DASHBOARD_COLUMNS = ("region STRING, age_buckets STRING, gender STRING, customer_segment STRING, overall_risk STRING, "
                     "accounts BIGINT, total_transactions BIGINT, total_inflows BIGINT, total_outflows BIGINT")


def owners(disp: DataFrame) -> DataFrame:
    """Per account, the smallest client holding an owner link."""
    return (disp.filter(F.upper(F.trim("type")) == "OWNER")
            .groupBy("account_id").agg(F.min("client_id").alias("owner_client_id")))


def account_overview(t: BankTables, as_of=AS_OF) -> DataFrame:
    """The wide per-account row over the register ``t.account``."""
    ledger = shared_ledger(t.trans)
    totals = account_totals(ledger).select("account_id", "total_transactions", "total_inflows",
                                           "total_outflows", "min_balance")
    segment = segments(ledger).select("account_id", "customer_segment")
    risk = reduce_alphabetical(_labelled(risk_factors(t.account, ledger, t.loan)))
    names = t.district.select(F.col("A1").alias("district_id"), F.col("A2").alias("district_name"))
    return (t.account
            .join(names, "district_id", "left")
            .join(totals, "account_id", "left")
            .join(segment, "account_id", "left")
            .join(risk, "account_id", "left")
            .join(owners(t.disp), "account_id", "left")
            .select("account_id", "district_name",
                    F.date_diff(as_date(as_of), F.col("date")).alias("account_duration_days"),
                    F.coalesce("total_transactions", F.lit(0)).alias("total_transactions"),
                    "total_inflows", "total_outflows", "min_balance", "customer_segment",
                    "overall_risk",
                    F.when(F.col("total_transactions").isNull(), "Inactive").otherwise("Active")
                    .alias("active_status"),
                    "owner_client_id"))


def account_360(spark: SparkSession, base: str) -> DataFrame:
    """One wide row per account of the register."""
    return conform(account_overview(BankTables(spark, base)), ACCOUNT_360_COLUMNS)


def dashboard_accounts(t: BankTables, as_of=AS_OF) -> DataFrame:
    """The wide account row with its region and the owner's age band and gender."""
    overview = conform(account_overview(t, as_of), ACCOUNT_360_COLUMNS)
    regions = (t.account.select("account_id", "district_id")
               .join(t.district.select(F.col("A1").alias("district_id"), F.col("A3").alias("region")), "district_id", "left")
               .select("account_id", "region"))
    owner = decode_clients(t.client, as_of).select(F.col("client_id").alias("owner_client_id"), "age_buckets", "gender")
    return overview.join(regions, "account_id", "left").join(owner, "owner_client_id", "left")


def dashboard_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild the dashboard: a table of accounts and its summary by the dashboard's filters.

    Each run writes both tables to new folders and then points the views ``dashboard_accounts`` and
    ``dashboard_summary`` at them. Until then readers see the tables of the run before, and a run that
    stops half-way changes nothing for them.
    """
    accounts = write_table(dashboard_accounts(BankTables(spark, base)), fresh_path(spark, "dashboard-accounts"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    summary = (accounts.groupBy("region", "age_buckets", "gender", "customer_segment", "overall_risk")
               .agg(F.count(F.lit(1)).alias("accounts"), *map(total, ("total_transactions", "total_inflows", "total_outflows"))))
    summary = write_table(conform(summary, DASHBOARD_COLUMNS), fresh_path(spark, "dashboard-summary"))
    publish_view(accounts, "dashboard_accounts")
    return publish_view(summary, "dashboard_summary")


# Reference SQL for the jobs above.
_PER_ACCOUNT_SQL = """
SELECT a.account_id, d.A2 AS district_name,
       CAST(DATE '2025-06-30' - a.date AS INT) AS account_duration_days,
       coalesce(t.total_transactions, 0) AS total_transactions, t.total_inflows, t.total_outflows, t.min_balance,
       s.customer_segment, r.overall_risk,
       CASE WHEN t.account_id IS NULL THEN 'Inactive' ELSE 'Active' END AS active_status,
       o.owner_client_id
FROM account a
LEFT JOIN district d ON d.A1 = a.district_id
LEFT JOIN totals t ON t.account_id = a.account_id
LEFT JOIN seg s ON s.account_id = a.account_id
LEFT JOIN risk r ON r.account_id = a.account_id
LEFT JOIN (SELECT account_id, min(client_id) AS owner_client_id FROM disp
           WHERE upper(trim(type)) = 'OWNER' GROUP BY account_id) o ON o.account_id = a.account_id"""

_PART_CTES = (ACCOUNT_TOTALS_CTE, """
seg AS (
    SELECT account_id,
           CASE WHEN tc = 3 AND bc = 3 THEN 'High-Value' WHEN tc = 2 AND bc = 2 THEN 'Regular'
                WHEN tc = 1 OR bc = 1 THEN 'Low-Engagement' END AS customer_segment
    FROM (SELECT account_id,
                 ntile(3) OVER (ORDER BY count(*) DESC, account_id) AS tc,
                 ntile(3) OVER (ORDER BY max(balance) DESC NULLS LAST, account_id) AS bc
          FROM ledger WHERE account_id IS NOT NULL GROUP BY account_id)
)""", """
risk AS (
    SELECT account_id, max(CASE
        WHEN loan_weight = 3 AND balance_weight = 1 AND lvl = 'High Risk' THEN 'Very High Risk'
        WHEN loan_weight = 3 AND balance_weight = 1 THEN (CASE WHEN lvl IS NULL THEN 'Low Risk' ELSE 'High Risk' END)
        WHEN loan_weight = 3 AND balance_weight = 2 AND lvl = 'High Risk' THEN 'High Risk'
        WHEN loan_weight = 3 AND balance_weight = 2 AND lvl IS NOT NULL THEN 'Medium Risk'
        WHEN loan_weight = 3 AND balance_weight = 3 AND lvl = 'High Risk' THEN 'Medium Risk'
        WHEN loan_weight = 2 AND balance_weight = 1 AND lvl = 'High Risk' THEN 'High Risk'
        WHEN loan_weight = 2 AND balance_weight = 1 AND lvl IS NOT NULL THEN 'Medium Risk'
        WHEN loan_weight = 2 AND balance_weight IN (2, 3) AND lvl = 'High Risk' THEN 'Medium Risk'
        WHEN loan_weight = 1 AND balance_weight = 1 AND lvl = 'High Risk' THEN 'Medium Risk'
        ELSE 'Low Risk' END) AS overall_risk
    FROM (SELECT a.account_id,
                 ntile(3) OVER (ORDER BY l.amount DESC NULLS LAST, a.account_id NULLS LAST,
                                t.trans_id NULLS LAST, l.loan_id NULLS LAST) AS loan_weight,
                 ntile(3) OVER (ORDER BY t.balance DESC NULLS LAST, a.account_id NULLS LAST,
                                t.trans_id NULLS LAST, l.loan_id NULLS LAST) AS balance_weight,
                 CASE WHEN upper(trim(l.status)) IN ('A', 'C') THEN 'Low Risk'
                      WHEN upper(trim(l.status)) = 'B' THEN 'Medium Risk'
                      WHEN upper(trim(l.status)) = 'D' THEN 'High Risk' END AS lvl
          FROM account a
          LEFT JOIN ledger t ON a.account_id = t.account_id
          LEFT JOIN loan l ON t.account_id = l.account_id)
    GROUP BY account_id
)""")

ACCOUNT_360_SQL = with_ledger(_PER_ACCOUNT_SQL, *_PART_CTES)

DASHBOARD_REFRESH_SQL = with_ledger("""
SELECT d.A3, c.age_buckets, c.gender, o.customer_segment, o.overall_risk, count(*), sum(o.total_transactions),
       coalesce(sum(o.total_inflows), 0), coalesce(sum(o.total_outflows), 0)
FROM per_account o JOIN account a ON a.account_id = o.account_id
LEFT JOIN district d ON d.A1 = a.district_id
LEFT JOIN aged c ON c.client_id = o.owner_client_id
GROUP BY ALL""", *_PART_CTES, BIRTH_CTE, f"""
per_account AS ({_PER_ACCOUNT_SQL})""")
