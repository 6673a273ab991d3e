"""Clients and accounts in comparison: whole holdings, spending beside that of peers, and loans under other limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.codes import CREDIT, OUTFLOW_TYPES, transaction_group
from ledgerlens.functions.shape import conform
from ledgerlens.operators.ledger import current_ledger
from ledgerlens.plans.overview import AS_OF, owners
from ledgerlens.plans.profile import decode_clients, owner_links
from ledgerlens.plans.review import loan_decision_features
from ledgerlens.plans.sql import BIRTH_CTE, GROUP_CASE, with_ledger
from ledgerlens.sources.tables import BankTables

SPENDING_BAND = 1000  # width of the bands in which peers are ranked


def client_portfolio(spark: SparkSession, base: str) -> DataFrame:
    """Money flows, balances and loans over all accounts that a client owns.

    Postings and loans are summed per account before they meet the owner links, so no busy account is joined row by row.
    """
    t = BankTables(spark, base)
    amount_of = lambda *types: F.sum(F.when(F.col("type").isin(*types), F.col("amount")))
    flows = current_ledger(t.trans).where("account_id IS NOT NULL").groupBy("account_id").agg(
        F.count(F.lit(1)).alias("total_transactions"), amount_of(CREDIT).alias("inflow"), amount_of(*OUTFLOW_TYPES).alias("outflow"),
        F.max_by("balance", F.struct("date", "trans_id")).alias("closing_balance"))
    loans = t.loan.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("amount").alias("loan_amount"),
        F.count_if(F.upper(F.trim("status")).isin("B", "D")).alias("loans_in_arrears"))
    held = (owner_links(t.disp).distinct().where("account_id IS NOT NULL").join(flows, "account_id", "left").join(loans, "account_id", "left")
            .withColumn("accounts", F.lit(1)).withColumn("overdrawn_accounts", (F.col("closing_balance") < 0).cast("int")))
    figures = ("accounts", "total_transactions", "inflow", "outflow", "closing_balance", "overdrawn_accounts", "loans", "loan_amount",
               "loans_in_arrears")
    sums = held.groupBy("client_id").agg(*(F.sum(c).alias(c) for c in figures))
    df = t.client.select("client_id").join(sums, "client_id", "left").fillna(0, list(figures))
    return conform(df, "client_id BIGINT, accounts BIGINT, total_transactions BIGINT, inflow DECIMAL(28,2), outflow DECIMAL(28,2), "
                       "closing_balance DECIMAL(28,2), overdrawn_accounts BIGINT, loans BIGINT, loan_amount DECIMAL(28,2), "
                       "loans_in_arrears BIGINT")


def beside_peers(rows: DataFrame, value: str, peers: list[str], band: int = SPENDING_BAND) -> DataFrame:
    """Add ``peers`` (rows with the same ``peers`` columns), ``peer_median`` of ``value`` and ``share_below``.

    There are few peer groups, and large ones. So rows are ranked within narrow bands of ``value``, and the bands' row
    counts say how many rows lie below each band. NULL is a peer value of its own.
    """
    rows = rows.withColumn("_band", F.floor(F.col(value) / band))
    below = Window.partitionBy(*peers).orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    bands = rows.groupBy(*peers, "_band").agg(F.count(F.lit(1)).alias("_n")).select(
        *(F.col(c).alias(f"_{c}") for c in peers), F.col("_band").alias("_of"), F.coalesce(F.sum("_n").over(below), F.lit(0)).alias("_below"),
        F.sum("_n").over(Window.partitionBy(*peers)).alias("peers"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in peers]
    in_band = Window.partitionBy(*peers, "_band").orderBy(value)
    ranked = (rows.withColumn("_rank", F.rank().over(in_band)).withColumn("_place", F.row_number().over(in_band))
              .join(bands, [*same, F.col("_band") == F.col("_of")]).drop(*(f"_{c}" for c in peers))
              .withColumn("share_below", (F.col("_below") + F.col("_rank") - 1) / F.col("peers"))
              .withColumn("_place", F.col("_below") + F.col("_place")))
    middle = F.col("_place").isin(F.floor((F.col("peers") + 1) / 2), F.floor(F.col("peers") / 2) + 1)
    medians = (ranked.where(middle).groupBy(*peers).agg(F.avg(F.col(value).cast("double")).alias("peer_median"))
               .select("peer_median", *(F.col(c).alias(f"_{c}") for c in peers)))
    return ranked.join(medians, same).drop("_band", "_of", "_below", "_rank", "_place", *(f"_{c}" for c in peers))


def peer_spending_comparison(spark: SparkSession, base: str, start: str = "2024-07-01", end: str = AS_OF) -> DataFrame:
    """What each account spends per category beside accounts of the same region and age band."""
    t = BankTables(spark, base)
    spent = (current_ledger(t.trans).where(F.col("type").isin(*OUTFLOW_TYPES) & F.col("amount").isNotNull()
                                           & F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
             .groupBy("account_id", transaction_group().alias("transaction_group")).agg(F.sum("amount").alias("spent")))
    bands = decode_clients(t.client, end).select(F.col("client_id").alias("owner_client_id"), "age_buckets")
    accounts = (t.account.select("account_id", "district_id")
                .join(t.district.select(F.col("A1").alias("district_id"), F.col("A3").alias("region")), "district_id", "left")
                .join(owners(t.disp), "account_id", "left").join(bands, "owner_client_id", "left"))
    df = beside_peers(spent.join(accounts, "account_id"), "spent", ["transaction_group", "region", "age_buckets"])
    return conform(df, "account_id BIGINT, transaction_group STRING, region STRING, age_buckets STRING, spent DECIMAL(28,2), "
                       "peers BIGINT, peer_median DOUBLE, share_below DOUBLE")


def credit_policy_backtest(spark: SparkSession, base: str, highest: int = 500, step: int = 10) -> DataFrame:
    """What limits on instalment to income would have approved and refused, and how those loans turned out.

    Only what was known at the grant counts. Each loan is held against every limit, and sums are taken before the shuffle.
    """
    terms = BankTables(spark, base).loan.select("loan_id", "amount", "duration")
    loans = (loan_decision_features(spark, base).select("loan_id", "postings", "inflow", "in_arrears").join(terms, "loan_id")
             .where("in_arrears IS NOT NULL AND postings > 0 AND duration >= 1"))
    # amount / duration <= limit / 100 * inflow / 12, without a division
    within = F.col("amount") * 1200 <= F.col("inflow") * F.col("duration") * F.col("limit_percent")
    limits = F.sequence(F.lit(step), F.lit(highest), F.lit(step))
    tried = (loans.withColumn("limit_percent", F.explode(limits))
             .withColumn("ok", F.coalesce((F.col("inflow") > 0) & within, F.lit(False))))
    sums = tried.groupBy("limit_percent").agg(
        F.count_if("ok").alias("approved"), F.count_if(F.col("ok") & F.col("in_arrears")).alias("approved_in_arrears"),
        F.sum(F.when(F.col("ok"), F.col("amount"))).alias("approved_amount"), F.count_if(~F.col("ok")).alias("refused"),
        F.count_if(~F.col("ok") & F.col("in_arrears")).alias("refused_in_arrears"))
    df = (spark.range(step, highest + 1, step).select(F.col("id").cast("int").alias("limit_percent")).join(sums, "limit_percent", "left")
          .fillna(0).withColumn("arrears_rate", F.when(F.col("approved") > 0, F.col("approved_in_arrears") / F.col("approved"))))
    return conform(df, "limit_percent INT, approved BIGINT, approved_in_arrears BIGINT, approved_amount DECIMAL(28,2), refused BIGINT, "
                       "refused_in_arrears BIGINT, arrears_rate DOUBLE")


# Reference SQL for the jobs above.
CLIENT_PORTFOLIO_SQL = with_ledger("""
SELECT c.client_id, count(o.account_id), coalesce(sum(f.n), 0), coalesce(sum(f.inflow), 0), coalesce(sum(f.outflow), 0),
       coalesce(sum(f.closing), 0), count(*) FILTER (f.closing < 0), coalesce(sum(l.n), 0), coalesce(sum(l.amount), 0),
       coalesce(sum(l.late), 0)
FROM client c
LEFT JOIN (SELECT DISTINCT client_id, account_id FROM disp WHERE upper(trim(type)) = 'OWNER') o ON o.client_id = c.client_id
LEFT JOIN flows f ON f.account_id = o.account_id
LEFT JOIN (SELECT account_id, count(*) AS n, sum(amount) AS amount, count(*) FILTER (upper(trim(status)) IN ('B', 'D')) AS late
           FROM loan GROUP BY account_id) l ON l.account_id = o.account_id
GROUP BY c.client_id""", """
flows AS (
    SELECT account_id, count(*) AS n, sum(amount) FILTER (type = 'PRIJEM') AS inflow,
           sum(amount) FILTER (type IN ('VYDAJ', 'VYBER')) AS outflow,
           list(balance ORDER BY date DESC, trans_id DESC)[1] AS closing
    FROM ledger GROUP BY account_id
)""")

PEER_SPENDING_COMPARISON_SQL = with_ledger("""
SELECT account_id, transaction_group, region, age_buckets, spent, count(*) OVER peer,
       median(CAST(spent AS DOUBLE)) OVER peer,
       (SELECT count(*) FROM placed q WHERE q.transaction_group = p.transaction_group AND q.region IS NOT DISTINCT FROM p.region
        AND q.age_buckets IS NOT DISTINCT FROM p.age_buckets AND q.spent < p.spent) / count(*) OVER peer
FROM placed p WINDOW peer AS (PARTITION BY transaction_group, region, age_buckets)""", BIRTH_CTE, f"""
spending AS (
    SELECT account_id, {GROUP_CASE} AS transaction_group, sum(amount) AS spent
    FROM ledger WHERE type IN ('VYDAJ', 'VYBER') AND amount IS NOT NULL AND date BETWEEN '2024-07-01' AND '2025-06-30'
    GROUP BY ALL
)""", """
placed AS (
    SELECT s.*, d.A3 AS region, c.age_buckets
    FROM spending s JOIN account a ON a.account_id = s.account_id LEFT JOIN district d ON d.A1 = a.district_id
    LEFT JOIN (SELECT account_id, min(client_id) AS client_id FROM disp WHERE upper(trim(type)) = 'OWNER' GROUP BY account_id) o
      ON o.account_id = s.account_id
    LEFT JOIN aged c ON c.client_id = o.client_id
)""")

CREDIT_POLICY_BACKTEST_SQL = """
WITH known AS (
    SELECT l.loan_id, l.account_id AS borrower, l.date AS granted, t.*
    FROM loan l JOIN trans t ON epoch_us(t.loaded_at) < epoch_us(CAST(l.date AS TIMESTAMP))
    QUALIFY row_number() OVER (PARTITION BY l.loan_id, t.trans_id ORDER BY t.loaded_at DESC) = 1
),
income AS (
    SELECT loan_id, coalesce(sum(amount) FILTER (upper(trim(type)) = 'PRIJEM'), 0) AS inflow
    FROM known WHERE account_id = borrower AND granted - date BETWEEN 1 AND 365 GROUP BY loan_id
),
tried AS (
    SELECT p.k * 10 AS percent, l.amount, upper(trim(l.status)) IN ('B', 'D') AS late,
           i.inflow > 0 AND l.amount * 1200 <= i.inflow * l.duration * p.k * 10 AS ok
    FROM range(1, 51) p(k), loan l JOIN income i ON i.loan_id = l.loan_id
    WHERE upper(trim(l.status)) IN ('A', 'B', 'C', 'D') AND l.duration >= 1
)
SELECT p.k * 10, count(*) FILTER (ok), count(*) FILTER (ok AND late), coalesce(sum(amount) FILTER (ok), 0),
       count(*) FILTER (NOT ok), count(*) FILTER (NOT ok AND late),
       CASE WHEN count(*) FILTER (ok) > 0 THEN count(*) FILTER (ok AND late) / count(*) FILTER (ok) END
FROM range(1, 51) p(k) LEFT JOIN tried t ON t.percent = p.k * 10 GROUP BY p.k"""
