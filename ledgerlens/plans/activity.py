"""Account activity over time: monthly counts, inactivity, dormancy, cohorts, gaps.

Most of these first reduce the ledger to one row per account and month (or
day) with a hash aggregation, which absorbs hot accounts on the map side.
Windows then run over those reduced rows; an account has at most one per
calendar month or day of the posting calendar, so no window sees an
unbounded group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.codes import CREDIT, OUTFLOW_TYPES, signed_amount
from ledgerlens.functions.demographics import as_date, month_index, month_text
from ledgerlens.functions.shape import conform
from ledgerlens.operators.ledger import current_ledger
from ledgerlens.operators.sequence import with_previous, with_running_sum
from ledgerlens.plans.sql import with_ledger
from ledgerlens.sources.storage import publish_view
from ledgerlens.sources.tables import BankTables

AS_OF = "2025-06-30"
MONTHLY_COLUMNS = "account_id BIGINT, transaction_month STRING, transaction_count BIGINT"


def monthly_counts(account: DataFrame, ledger: DataFrame) -> DataFrame:
    """Postings per account and month; an account without any gets one NULL-month row of 0."""
    counts = (ledger.filter(F.col("account_id").isNotNull())
              .groupBy("account_id", month_text("date").alias("transaction_month"))
              .agg(F.count(F.lit(1)).alias("transaction_count")))
    return (account.select("account_id").join(counts, "account_id", "left")
            .withColumn("transaction_count", F.coalesce("transaction_count", F.lit(0))))


def monthly_activity(spark: SparkSession, base: str) -> DataFrame:
    """Each account's postings per calendar month, keeping accounts that never posted."""
    t = BankTables(spark, base)
    return conform(monthly_counts(t.account, current_ledger(t.trans)), MONTHLY_COLUMNS)


def inactive_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Accounts that never posted a transaction."""
    t = BankTables(spark, base)
    posted = current_ledger(t.trans).select("account_id").filter(F.col("account_id").isNotNull()) \
        .distinct()
    return conform(t.account.select("account_id").join(posted, "account_id", "left_anti"),
                   "account_id BIGINT")


def active_inactive_customers(spark: SparkSession, base: str, ledger: DataFrame | None = None) -> DataFrame:
    """Account-months labelled Active, Low Activity or Inactive; published as a view."""
    t = BankTables(spark, base)
    counts = monthly_counts(t.account, current_ledger(t.trans) if ledger is None else ledger)
    status = (F.when(F.col("transaction_count") == 0, "Inactive")
              .when(F.col("transaction_count") > 1, "Active")
              .otherwise("Low Activity"))
    return publish_view(conform(counts.withColumn("active_status", status),
                                MONTHLY_COLUMNS + ", active_status STRING"),
                        "active_inactive_customers")


def _active_months(ledger: DataFrame) -> DataFrame:
    """Distinct (account, month index) pairs with postings."""
    return (ledger.filter(F.col("account_id").isNotNull())
            .select("account_id", month_index("date").alias("m"))
            .distinct())


def dormant_accounts(spark: SparkSession, base: str, as_of=AS_OF, months: int = 6) -> DataFrame:
    """Accounts with ``months`` or more empty months since opening; dormant if the last ``months`` are empty."""
    t = BankTables(spark, base)
    end = month_index(as_date(as_of))
    accounts = (t.account.filter(F.col("date").isNotNull() & (F.col("date") <= as_date(as_of)))
                .select("account_id", month_index("date").alias("open_m")))
    active = _active_months(current_ledger(t.trans))
    in_range = (accounts.join(active, "account_id")
                .filter((F.col("m") >= F.col("open_m")) & (F.col("m") <= end))
                .groupBy("account_id")
                .agg(F.count(F.lit(1)).alias("active"),
                     F.count_if(F.col("m") > end - months).alias("recent")))
    df = (accounts.join(in_range, "account_id", "left")
          .withColumn("months_open", (end - F.col("open_m") + 1).cast("int"))
          .withColumn("empty_months",
                      (F.col("months_open") - F.coalesce("active", F.lit(0))).cast("int"))
          .withColumn("dormant", F.coalesce("recent", F.lit(0)) == 0)
          .filter(F.col("empty_months") >= months))
    return conform(df, "account_id BIGINT, months_open INT, empty_months INT, dormant BOOLEAN")


def opening_cohort_activity(spark: SparkSession, base: str) -> DataFrame:
    """Active accounts of each opening-month cohort in each month since opening."""
    t = BankTables(spark, base)
    accounts = (t.account.filter(F.col("date").isNotNull())
                .select("account_id", month_text("date").alias("cohort_month"),
                        month_index("date").alias("open_m")))
    sizes = accounts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (accounts.join(_active_months(current_ledger(t.trans)), "account_id")
              .withColumn("months_since_open", (F.col("m") - F.col("open_m")).cast("int"))
              .filter(F.col("months_since_open") >= 0)
              .groupBy("cohort_month", "months_since_open")
              .agg(F.count(F.lit(1)).alias("active_accounts")))
    df = active.join(sizes, "cohort_month")
    return conform(df, "cohort_month STRING, months_since_open INT, cohort_size BIGINT, "
                       "active_accounts BIGINT")


def transaction_gap_stats(spark: SparkSession, base: str) -> DataFrame:
    """Number, mean and longest spacing in days between consecutive postings per account.

    Same-day postings are 0 days apart, so the mean is the span from first to
    last posting over the number of gaps, and the longest gap is the longest
    distance between consecutive posting days: both come from the account's
    distinct posting days, at most one row per calendar day.
    """
    t = BankTables(spark, base)
    days = (current_ledger(t.trans).filter(F.col("account_id").isNotNull())
            .groupBy("account_id", "date").agg(F.count(F.lit(1)).alias("n")))
    by_day = Window.partitionBy("account_id").orderBy("date")
    df = (days.withColumn("gap", F.date_diff("date", F.lag("date").over(by_day)))
          .groupBy("account_id")
          .agg(F.sum("n").alias("rows"), F.min("date").alias("first"), F.max("date").alias("last"),
               F.coalesce(F.max("gap"), F.lit(0)).alias("max_gap_days"))
          .filter(F.col("rows") >= 2)
          .withColumn("gaps", F.col("rows") - 1)
          .withColumn("mean_gap_days", F.date_diff("last", "first") / F.col("gaps")))
    return conform(df, "account_id BIGINT, gaps BIGINT, mean_gap_days DOUBLE, max_gap_days INT")


def month_end_balances(spark: SparkSession, base: str) -> DataFrame:
    """Closing balance and posting count of each account for each month it posted in."""
    t = BankTables(spark, base)
    df = (current_ledger(t.trans).filter(F.col("account_id").isNotNull())
          .groupBy("account_id", month_text("date").alias("transaction_month"))
          .agg(F.max_by("balance", F.struct("date", "trans_id")).alias("closing_balance"),
               F.count(F.lit(1)).alias("postings")))
    return conform(df, "account_id BIGINT, transaction_month STRING, "
                       "closing_balance DECIMAL(18,2), postings BIGINT")


def balance_history(ledger: DataFrame) -> DataFrame:
    """Closing balance per account and posting day, with the days it stays valid.

    One row per account and day with a reported balance: the balance of the
    day's last posting (by ``trans_id``), valid from that day until the day
    before the account's next such day (``valid_to`` is NULL for the latest).
    The daily closing is a grouped ``max_by``, combined map-side; the window
    that finds the next day then holds one row per day of an account, so it
    is bounded by the posting calendar, however many postings an account has.
    """
    days = (ledger.filter(F.col("account_id").isNotNull() & F.col("balance").isNotNull())
            .groupBy("account_id", F.col("date").alias("valid_from"))
            .agg(F.max_by("balance", "trans_id").alias("closing_balance")))
    nxt = F.lead("valid_from").over(Window.partitionBy("account_id").orderBy("valid_from"))
    return days.withColumn("valid_to", F.date_sub(nxt, 1))


def account_balance_history(spark: SparkSession, base: str) -> DataFrame:
    """Each account's closing balance as validity intervals, for balance-at-date lookups."""
    df = balance_history(current_ledger(BankTables(spark, base).trans))
    return conform(df, "account_id BIGINT, valid_from DATE, valid_to DATE, closing_balance DECIMAL(18,2)")


def yearly_turnover_growth(spark: SparkSession, base: str) -> DataFrame:
    """Yearly inflow and outflow per account with inflow growth on the previous year."""
    t = BankTables(spark, base)
    zero = F.lit(0).cast("decimal(18,2)")
    yearly = (current_ledger(t.trans).filter(F.col("account_id").isNotNull())
              .groupBy("account_id", F.year("date").alias("year"))
              .agg(F.coalesce(F.sum(F.when(F.col("type") == CREDIT, F.col("amount"))), zero)
                   .alias("inflow"),
                   F.coalesce(F.sum(F.when(F.col("type").isin(*OUTFLOW_TYPES), F.col("amount"))),
                              zero).alias("outflow")))
    by_year = Window.partitionBy("account_id").orderBy("year")
    prev = F.when(F.lag("year").over(by_year) == F.col("year") - 1, F.lag("inflow").over(by_year))
    df = (yearly.withColumn("prev_inflow", prev)
          .withColumn("inflow_growth",
                      F.when(F.col("prev_inflow") != 0,
                             F.col("inflow").cast("double") / F.col("prev_inflow").cast("double") - 1)))
    return conform(df, "account_id BIGINT, year INT, inflow DECIMAL(28,2), outflow DECIMAL(28,2), "
                       "prev_inflow DECIMAL(28,2), inflow_growth DOUBLE")


def top_outflow_accounts_by_district(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """The ``top`` accounts by total outflow in each district.

    The per-district ranking is a group-limited window: Spark keeps only the
    leading rows of each district on the map side before the shuffle, so a
    large district never moves whole.
    """
    t = BankTables(spark, base)
    outflow = (current_ledger(t.trans)
               .filter(F.col("account_id").isNotNull() & F.col("type").isin(*OUTFLOW_TYPES))
               .groupBy("account_id")
               .agg(F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(18,2)")).alias("total_outflow")))
    ranked = (t.account.filter(F.col("district_id").isNotNull())
              .select("account_id", "district_id")
              .join(outflow, "account_id")
              .withColumn("rank", F.row_number().over(
                  Window.partitionBy("district_id")
                  .orderBy(F.col("total_outflow").desc(), F.col("account_id").asc())))
              .filter(F.col("rank") <= top))
    return conform(ranked, "district_id INT, rank INT, account_id BIGINT, total_outflow DECIMAL(28,2)")


def overdraft_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Each account's runs of consecutive overdrawn postings."""
    t = BankTables(spark, base)
    rows = (current_ledger(t.trans)
            .filter(F.col("account_id").isNotNull() & F.col("balance").isNotNull())
            .select("account_id", "date", "trans_id", "balance"))
    with_prev = with_previous(rows, ["balance"], 1)
    negative = F.col("balance") < 0
    starts = with_prev.withColumn(
        "_start", (negative & (F.col("prev1_balance").isNull() | (F.col("prev1_balance") >= 0)))
        .cast("long"))
    numbered = with_running_sum(starts, "_start", "episode")
    df = (numbered.filter(negative)
          .groupBy("account_id", "episode")
          .agg(F.min_by("trans_id", F.struct("date", "trans_id")).alias("start_trans_id"),
               F.min("date").alias("start_date"), F.max("date").alias("end_date"),
               F.count(F.lit(1)).alias("postings"), F.min("balance").alias("lowest_balance")))
    return conform(df, "account_id BIGINT, start_trans_id BIGINT, start_date DATE, end_date DATE, "
                       "postings BIGINT, lowest_balance DECIMAL(18,2)")


# Reference SQL for the jobs above.
_MONTHLY = """
monthly AS (
    SELECT a.account_id, strftime(l.date, '%Y-%m') AS transaction_month, count(l.trans_id) AS transaction_count
    FROM account a LEFT JOIN ledger l ON a.account_id = l.account_id
    GROUP BY ALL
)"""

MONTHLY_ACTIVITY_SQL = with_ledger("SELECT * FROM monthly", _MONTHLY)

INACTIVE_ACCOUNTS_SQL = with_ledger(
    "SELECT account_id FROM account WHERE account_id NOT IN "
    "(SELECT account_id FROM ledger WHERE account_id IS NOT NULL)")

ACTIVE_INACTIVE_CUSTOMERS_SQL = with_ledger("""
SELECT *, CASE transaction_count WHEN 0 THEN 'Inactive' WHEN 1 THEN 'Low Activity' ELSE 'Active' END
FROM monthly""", _MONTHLY)

DORMANT_ACCOUNTS_SQL = with_ledger("""
SELECT * FROM (
    SELECT a.account_id, CAST(datediff('month', date_trunc('month', a.date), DATE '2025-06-01') + 1 AS INT)
               AS months_open,
           CAST(datediff('month', date_trunc('month', a.date), DATE '2025-06-01') + 1
                - (SELECT count(DISTINCT date_trunc('month', l.date)) FROM ledger l
                   WHERE l.account_id = a.account_id
                     AND date_trunc('month', l.date) BETWEEN date_trunc('month', a.date) AND DATE '2025-06-01')
                AS INT) AS empty_months,
           (SELECT count(*) FROM ledger l WHERE l.account_id = a.account_id
              AND date_trunc('month', l.date) BETWEEN greatest(date_trunc('month', a.date), DATE '2025-01-01')
                                                  AND DATE '2025-06-01') = 0 AS dormant
    FROM account a WHERE a.date IS NOT NULL AND a.date <= DATE '2025-06-30')
WHERE empty_months >= 6""")

OPENING_COHORT_ACTIVITY_SQL = with_ledger("""
SELECT strftime(a.date, '%Y-%m') AS cohort_month,
       CAST(datediff('month', date_trunc('month', a.date), date_trunc('month', l.date)) AS INT) AS months_since_open,
       (SELECT count(*) FROM account b WHERE b.date IS NOT NULL
          AND strftime(b.date, '%Y-%m') = strftime(a.date, '%Y-%m')) AS cohort_size,
       count(DISTINCT a.account_id) AS active_accounts
FROM account a JOIN ledger l ON l.account_id = a.account_id
WHERE a.date IS NOT NULL AND date_trunc('month', l.date) >= date_trunc('month', a.date)
GROUP BY 1, 2, 3""")

TRANSACTION_GAP_STATS_SQL = with_ledger("""
SELECT account_id, count(gap) AS gaps, avg(gap) AS mean_gap_days, CAST(max(gap) AS INT) AS max_gap_days
FROM (SELECT account_id, date - lag(date) OVER (PARTITION BY account_id ORDER BY date, trans_id) AS gap
      FROM ledger WHERE account_id IS NOT NULL)
GROUP BY account_id HAVING count(gap) >= 1""")

MONTH_END_BALANCES_SQL = with_ledger("""
SELECT account_id, strftime(date, '%Y-%m') AS transaction_month,
       arg_max_null(balance, (date, trans_id)) AS closing_balance, count(*) AS postings
FROM ledger WHERE account_id IS NOT NULL GROUP BY ALL""")

ACCOUNT_BALANCE_HISTORY_SQL = with_ledger("""
SELECT account_id, valid_from,
       lead(valid_from) OVER (PARTITION BY account_id ORDER BY valid_from) - 1 AS valid_to,
       closing_balance
FROM (SELECT account_id, date AS valid_from, arg_max(balance, trans_id) AS closing_balance
      FROM ledger WHERE account_id IS NOT NULL AND balance IS NOT NULL GROUP BY ALL)""")

YEARLY_TURNOVER_GROWTH_SQL = with_ledger("""
SELECT y.*, p.inflow AS prev_inflow,
       CAST(y.inflow AS DOUBLE) / nullif(CAST(p.inflow AS DOUBLE), 0) - 1 AS inflow_growth
FROM (SELECT account_id, CAST(year(date) AS INT) AS year,
             coalesce(sum(amount) FILTER (WHERE type = 'PRIJEM'), 0) AS inflow,
             coalesce(sum(amount) FILTER (WHERE type IN ('VYDAJ', 'VYBER')), 0) AS outflow
      FROM ledger WHERE account_id IS NOT NULL GROUP BY ALL) y
LEFT JOIN (SELECT account_id, year(date) AS year,
                  coalesce(sum(amount) FILTER (WHERE type = 'PRIJEM'), 0) AS inflow
           FROM ledger WHERE account_id IS NOT NULL GROUP BY ALL) p
  ON p.account_id = y.account_id AND p.year = y.year - 1""")

TOP_OUTFLOW_ACCOUNTS_BY_DISTRICT_SQL = with_ledger("""
SELECT district_id, CAST(rank AS INT), account_id, total_outflow FROM (
    SELECT a.district_id, a.account_id, o.total_outflow,
           row_number() OVER (PARTITION BY a.district_id ORDER BY o.total_outflow DESC, a.account_id) AS rank
    FROM account a
    JOIN (SELECT account_id, coalesce(sum(amount), 0) AS total_outflow FROM ledger
          WHERE type IN ('VYDAJ', 'VYBER') AND account_id IS NOT NULL GROUP BY account_id) o
      ON o.account_id = a.account_id
    WHERE a.district_id IS NOT NULL)
WHERE rank <= 10""")

OVERDRAFT_EPISODES_SQL = with_ledger("""
SELECT account_id, arg_min(trans_id, (date, trans_id)) AS start_trans_id, min(date) AS start_date,
       max(date) AS end_date, count(*) AS postings, min(balance) AS lowest_balance
FROM (SELECT *, sum(CASE WHEN balance < 0 AND (prev IS NULL OR prev >= 0) THEN 1 ELSE 0 END)
                    OVER (PARTITION BY account_id ORDER BY date, trans_id) AS episode
      FROM (SELECT account_id, date, trans_id, balance,
                   lag(balance) OVER (PARTITION BY account_id ORDER BY date, trans_id) AS prev
            FROM ledger WHERE account_id IS NOT NULL AND balance IS NOT NULL))
WHERE balance < 0
GROUP BY account_id, episode""")
