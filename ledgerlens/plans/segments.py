"""Balance tiers, churn flags and value segments built on equal-count thirds.

Every third here is an exact ``NTILE(3)`` over the whole ledger or over all
accounts. :mod:`ledgerlens.operators.selection` finds the keys at the two cuts,
so no row is moved to be ranked.

The published segment labels keep their historical meaning, which runs
against everyday reading: thirds are taken in descending order, so tile 1
holds the busiest accounts with the highest balances and ``High-Value``
marks the least active, lowest-balance third. :func:`corrected_customer_segments`
offers the evident intent (ascending thirds, plain counts, a reachable
``At-Risk`` and no unlabelled cells).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.demographics import as_date, month_text
from ledgerlens.functions.shape import conform
from ledgerlens.operators.ledger import current_ledger
from ledgerlens.operators.selection import By, with_tiles
from ledgerlens.plans.sql import with_ledger
from ledgerlens.sources.storage import publish_view, reliable_checkpoint
from ledgerlens.sources.tables import BankTables

AS_OF = "2025-06-30"
TIER_LABELS = ("low-balance", "moderate-balance", "high-balance")
CHURN_COLUMNS = ("account_id BIGINT, low_balance_months BIGINT, total_months BIGINT, "
                 "churn_risk_flag STRING")


def balance_tiers(ledger: DataFrame, feed: DataFrame | None = None) -> DataFrame:
    """Ledger rows with ``balance_tile`` (1..3) and ``balance_category``.

    Thirds of all rows (NULL accounts included) by ascending balance, NULL
    first, ties broken by ``trans_id``. The first guess at the cuts may come from
    the raw ``feed``, which takes no shuffle to read.
    """
    rows = ledger.select("trans_id", "account_id", "balance", "date")
    tiled = with_tiles(rows, 3, {"balance_tile": [By("balance"), By("trans_id")]}, like=feed)
    label = F.when(F.col("balance_tile") == 1, TIER_LABELS[0]) \
        .when(F.col("balance_tile") == 2, TIER_LABELS[1]) \
        .when(F.col("balance_tile") == 3, TIER_LABELS[2])
    return tiled.withColumn("balance_category", label)


def customer_financial_behavior(spark: SparkSession, base: str, ledger: DataFrame | None = None) -> DataFrame:
    """Every posting placed in a low, moderate or high balance third; published as a view.

    A stored valid ``ledger`` saves deriving it from the feed again.
    """
    trans = BankTables(spark, base).trans
    tiers = balance_tiers(current_ledger(trans), trans) if ledger is None else balance_tiers(ledger)
    return publish_view(conform(tiers, "trans_id BIGINT, account_id BIGINT, "
                                       "balance DECIMAL(18,2), date DATE, balance_category STRING"),
                        "customer_financial_behavior")


def _churn_flag(low: str, threshold: int) -> F.Column:
    return F.when(F.col(low) >= threshold, "At Risk").otherwise("Stable")


def churn_by_rows(tiers: DataFrame, threshold: int = 3) -> DataFrame:
    """Per account: postings in the low tier, all postings, and the churn flag."""
    return (tiers.filter(F.col("account_id").isNotNull())
            .groupBy("account_id")
            .agg(F.count_if(F.col("balance_tile") == 1).alias("low_balance_months"),
                 F.count(F.lit(1)).alias("total_months"))
            .withColumn("churn_risk_flag", _churn_flag("low_balance_months", threshold)))


def churn_by_months(tiers: DataFrame, threshold: int = 3) -> DataFrame:
    """Per account: calendar months with a low-tier posting, active months, churn flag."""
    per_month = (tiers.filter(F.col("account_id").isNotNull())
                 .groupBy("account_id", month_text("date").alias("month"))
                 .agg(F.max(F.col("balance_tile") == 1).alias("low")))
    return (per_month.groupBy("account_id")
            .agg(F.count_if("low").alias("low_balance_months"),
                 F.count(F.lit(1)).alias("total_months"))
            .withColumn("churn_risk_flag", _churn_flag("low_balance_months", threshold)))


def low_balance_churn(spark: SparkSession, base: str, threshold: int = 3) -> DataFrame:
    """Accounts with ``threshold`` or more postings in the lowest balance third are At Risk."""
    trans = BankTables(spark, base).trans
    tiers = balance_tiers(current_ledger(trans), trans)
    return conform(churn_by_rows(tiers, threshold), CHURN_COLUMNS)


def monthly_low_balance_churn(spark: SparkSession, base: str, threshold: int = 3) -> DataFrame:
    """Churn flag counting calendar months in the lowest balance third."""
    trans = BankTables(spark, base).trans
    tiers = balance_tiers(current_ledger(trans), trans)
    return conform(churn_by_months(tiers, threshold), CHURN_COLUMNS)


def recent_low_balance_churn(spark: SparkSession, base: str, as_of=AS_OF, months: int = 6,
                             threshold: int = 3) -> DataFrame:
    """Churn flag over postings of the last ``months`` months; tiers from all history."""
    trans = BankTables(spark, base).trans
    tiers = balance_tiers(current_ledger(trans), trans)
    recent = tiers.filter(F.col("date") >= F.add_months(as_date(as_of), -months))
    return conform(churn_by_rows(recent, threshold), CHURN_COLUMNS)


def account_activity(ledger: DataFrame) -> DataFrame:
    """Per account in the ledger: posting count ``n`` and highest balance.

    The result is stored: thirds read it several times, and it is far smaller than the ledger.
    """
    return reliable_checkpoint(ledger.filter(F.col("account_id").isNotNull())
            .groupBy("account_id")
            .agg(F.count(F.lit(1)).alias("n"), F.max("balance").alias("latest_balance")))


def account_thirds(ledger: DataFrame) -> DataFrame:
    """Descending frequency and balance thirds of accounts, as published.

    ``total_transactions`` is the squared posting count: the published view
    sums each account's count over its own postings. Squaring keeps the
    order, so the thirds are those of the plain count. Beyond some three
    billion postings the square has no place in a long and is NULL.
    """
    acc = account_activity(ledger).withColumn("total_transactions", F.try_multiply(F.col("n"), F.col("n")))
    return with_tiles(acc, 3, {
        "transaction_category": [By("n", descending=True), By("account_id")],
        "balance_category": [By("latest_balance", descending=True), By("account_id")],
    })


def account_ranks(spark: SparkSession, base: str) -> DataFrame:
    """Accounts in descending thirds by posting frequency and by highest balance."""
    ranks = account_thirds(current_ledger(BankTables(spark, base).trans))
    return conform(ranks, "account_id BIGINT, total_transactions BIGINT, "
                          "latest_balance DECIMAL(18,2), transaction_category INT, "
                          "balance_category INT")


def published_segment(freq: str = "transaction_category", bal: str = "balance_category") -> F.Column:
    """Segment label under the published rules (tile 1 = largest values).

    Cells (3, 2), (3, 1)... other than those named get no label; the rule
    for ``At-Risk`` comes after a broader one and never fires.
    """
    f, b = F.col(freq), F.col(bal)
    return (F.when((f == 3) & (b == 3), "High-Value")
            .when((f == 2) & (b == 2), "Regular")
            .when((f == 1) | (b == 1), "Low-Engagement"))


def segments(ledger: DataFrame) -> DataFrame:
    """Accounts with their descending thirds and the published segment label."""
    return account_thirds(ledger).withColumn("customer_segment", published_segment())


def customer_segmentation(spark: SparkSession, base: str, ledger: DataFrame | None = None) -> DataFrame:
    """Value segments from frequency and balance thirds, published as a view."""
    seg = segments(current_ledger(BankTables(spark, base).trans) if ledger is None else ledger)
    return publish_view(conform(seg, "account_id BIGINT, total_transactions BIGINT, "
                                     "latest_balance DECIMAL(18,2), balance_category INT, "
                                     "customer_segment STRING"),
                        "customer_segmentation")


def corrected_segment(freq: str = "frequency_tile", bal: str = "balance_tile") -> F.Column:
    """Segment label of a pair of ascending thirds; every pair has one."""
    f, b = F.col(freq), F.col(bal)
    return (F.when((f == 1) & (b == 1), "At-Risk")
            .when((f == 3) & (b == 3), "High-Value")
            .when((f == 1) | (b == 1), "Low-Engagement")
            .otherwise("Regular"))


def corrected_segments(ledger: DataFrame) -> DataFrame:
    """Ascending thirds of plain counts and balances, with every cell labelled."""
    acc = account_activity(ledger).withColumnRenamed("n", "total_transactions")
    tiled = with_tiles(acc, 3, {
        "frequency_tile": [By("total_transactions"), By("account_id")],
        "balance_tile": [By("latest_balance"), By("account_id")],
    })
    return tiled.withColumn("customer_segment", corrected_segment())


def corrected_customer_segments(spark: SparkSession, base: str) -> DataFrame:
    """Value segments with ascending thirds, plain counts and a reachable At-Risk."""
    seg = corrected_segments(current_ledger(BankTables(spark, base).trans))
    return conform(seg, "account_id BIGINT, total_transactions BIGINT, "
                        "latest_balance DECIMAL(18,2), frequency_tile INT, balance_tile INT, "
                        "customer_segment STRING")


def region_segment_mix(spark: SparkSession, base: str) -> DataFrame:
    """Segmented accounts per region and published segment, with their share."""
    t = BankTables(spark, base)
    seg = segments(current_ledger(t.trans)).select("account_id", "customer_segment")
    regions = (t.account.select("account_id", "district_id")
               .join(t.district.select(F.col("A1").alias("district_id"), F.col("A3").alias("region")),
                     "district_id", "left")
               .select("account_id", "region"))
    counts = (seg.join(regions, "account_id", "left")
              .groupBy("region", "customer_segment")
              .agg(F.count(F.lit(1)).alias("accounts")))
    # One row per (region, segment): a small, bounded table.
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    df = counts.withColumn("share", F.col("accounts") / F.sum("accounts").over(everything))
    return conform(df, "region STRING, customer_segment STRING, accounts BIGINT, share DOUBLE")


def district_churn_vs_unemployment(spark: SparkSession, base: str, threshold: int = 3) -> DataFrame:
    """Share of churn-risk accounts per district beside the district's labour figures.

    The churn flag is the low-balance rule of :func:`churn_by_rows`. Each
    flagged account is placed in its district through the account register,
    and accounts the register does not know are kept under a NULL district.
    ``unemployment_rate`` is the later year's rate, or the earlier year's
    where that is missing. The per-district table is then small (one row per
    district), and the account-level work is one key join and a map-side
    combined count.
    """
    t = BankTables(spark, base)
    churn = churn_by_rows(balance_tiers(current_ledger(t.trans)), threshold)
    placed = churn.join(t.account.select("account_id", "district_id"), "account_id", "left")
    per_district = (placed.groupBy("district_id")
                    .agg(F.count(F.lit(1)).alias("accounts"),
                         F.count_if(F.col("churn_risk_flag") == "At Risk").alias("at_risk_accounts"))
                    .withColumn("at_risk_share", F.col("at_risk_accounts") / F.col("accounts")))
    labour = t.district.select(
        F.col("A1").alias("district_id"), F.col("A2").alias("district_name"), F.col("A3").alias("region"),
        F.coalesce(F.col("A13"), F.trim("A12").try_cast("double")).alias("unemployment_rate"),
        F.col("A11").alias("avg_salary"), F.col("A10").alias("urban_share"))
    df = per_district.join(labour, "district_id", "left")
    return conform(df, "district_id INT, district_name STRING, region STRING, accounts BIGINT, "
                       "at_risk_accounts BIGINT, at_risk_share DOUBLE, unemployment_rate DOUBLE, "
                       "avg_salary INT, urban_share DOUBLE")


# Reference SQL for the jobs above.
_TIERS = """
tiers AS (
    SELECT trans_id, account_id, balance, date,
           ntile(3) OVER (ORDER BY balance ASC NULLS FIRST, trans_id) AS tile
    FROM ledger
)"""

CUSTOMER_FINANCIAL_BEHAVIOR_SQL = with_ledger("""
SELECT trans_id, account_id, balance, date,
       CASE tile WHEN 1 THEN 'low-balance' WHEN 2 THEN 'moderate-balance' ELSE 'high-balance' END
FROM tiers""", _TIERS)

LOW_BALANCE_CHURN_SQL = with_ledger("""
SELECT account_id, count(*) FILTER (WHERE tile = 1) AS low_balance_months, count(*) AS total_months,
       CASE WHEN count(*) FILTER (WHERE tile = 1) >= 3 THEN 'At Risk' ELSE 'Stable' END
FROM tiers WHERE account_id IS NOT NULL GROUP BY account_id""", _TIERS)

MONTHLY_LOW_BALANCE_CHURN_SQL = with_ledger("""
SELECT account_id,
       count(DISTINCT strftime(date, '%Y-%m')) FILTER (WHERE tile = 1) AS low_balance_months,
       count(DISTINCT strftime(date, '%Y-%m')) AS total_months,
       CASE WHEN count(DISTINCT strftime(date, '%Y-%m')) FILTER (WHERE tile = 1) >= 3
            THEN 'At Risk' ELSE 'Stable' END
FROM tiers WHERE account_id IS NOT NULL GROUP BY account_id""", _TIERS)

RECENT_LOW_BALANCE_CHURN_SQL = with_ledger("""
SELECT account_id, count(*) FILTER (WHERE tile = 1) AS low_balance_months, count(*) AS total_months,
       CASE WHEN count(*) FILTER (WHERE tile = 1) >= 3 THEN 'At Risk' ELSE 'Stable' END
FROM tiers WHERE account_id IS NOT NULL AND date >= DATE '2024-12-30'
GROUP BY account_id""", _TIERS)

_RANKS = """
acc AS (
    SELECT account_id, count(*) * count(*) AS total_transactions, max(balance) AS latest_balance,
           count(*) AS n
    FROM ledger WHERE account_id IS NOT NULL GROUP BY account_id
),
ranked AS (
    SELECT *, ntile(3) OVER (ORDER BY total_transactions DESC, account_id) AS transaction_category,
           ntile(3) OVER (ORDER BY latest_balance DESC NULLS LAST, account_id) AS balance_category
    FROM acc
),
seg AS (
    SELECT *, CASE WHEN transaction_category = 3 AND balance_category = 3 THEN 'High-Value'
                   WHEN transaction_category = 2 AND balance_category = 2 THEN 'Regular'
                   WHEN transaction_category = 1 OR balance_category = 1 THEN 'Low-Engagement'
              END AS customer_segment
    FROM ranked
)"""

ACCOUNT_RANKS_SQL = with_ledger("""
SELECT account_id, total_transactions, latest_balance, transaction_category, balance_category
FROM ranked""", _RANKS)

CUSTOMER_SEGMENTATION_SQL = with_ledger("""
SELECT account_id, total_transactions, latest_balance, balance_category, customer_segment
FROM seg""", _RANKS)

CORRECTED_CUSTOMER_SEGMENTS_SQL = with_ledger("""
SELECT account_id, total_transactions, latest_balance, frequency_tile, balance_tile,
       CASE WHEN frequency_tile = 1 AND balance_tile = 1 THEN 'At-Risk'
            WHEN frequency_tile = 3 AND balance_tile = 3 THEN 'High-Value'
            WHEN frequency_tile = 1 OR balance_tile = 1 THEN 'Low-Engagement'
            ELSE 'Regular' END
FROM (SELECT account_id, count(*) AS total_transactions, max(balance) AS latest_balance,
             ntile(3) OVER (ORDER BY count(*), account_id) AS frequency_tile,
             ntile(3) OVER (ORDER BY max(balance) ASC NULLS FIRST, account_id) AS balance_tile
      FROM ledger WHERE account_id IS NOT NULL GROUP BY account_id)""")

REGION_SEGMENT_MIX_SQL = with_ledger("""
SELECT d.A3 AS region, s.customer_segment, count(*) AS accounts,
       count(*) / sum(count(*)) OVER () AS share
FROM seg s
LEFT JOIN account a ON a.account_id = s.account_id
LEFT JOIN district d ON d.A1 = a.district_id
GROUP BY ALL""", _RANKS)

DISTRICT_CHURN_VS_UNEMPLOYMENT_SQL = """
WITH churn (account_id, low_balance_months, total_months, churn_risk_flag) AS (""" + LOW_BALANCE_CHURN_SQL + """),
placed AS (
    SELECT c.*, a.district_id FROM churn c LEFT JOIN account a ON a.account_id = c.account_id),
per_district AS (
    SELECT district_id, count(*) AS accounts,
           count(*) FILTER (WHERE churn_risk_flag = 'At Risk') AS at_risk_accounts
    FROM placed GROUP BY district_id)
SELECT p.district_id, d.A2 AS district_name, d.A3 AS region, p.accounts, p.at_risk_accounts,
       p.at_risk_accounts / p.accounts AS at_risk_share,
       coalesce(d.A13, TRY_CAST(trim(d.A12) AS DOUBLE)) AS unemployment_rate,
       d.A11 AS avg_salary, d.A10 AS urban_share
FROM per_district p LEFT JOIN district d ON d.A1 = p.district_id"""
