"""Loan repayment tracking: instalments due against loan payments received.

Every loan is due one instalment a month, for ``duration`` months after the
grant month. Loan payments are the ledger postings with purpose code
``UVER``. An account with two loans pays both from the same account, so the
comparison is made per account and month: the instalments of all loans
running that month against all loan payments posted that month.

Plan: the schedule has one row per loan and month (at most 60 per loan),
built by exploding a month sequence. The payments side is a grouped sum of
the ledger by account and month, combined map-side, so an account with a
third of all postings reaches the shuffle as one partial row per task. The
two sides join on (account, month). The last month tracked is the ledger's
last posting month, a single value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.demographics import month_index, month_name
from ledgerlens.functions.shape import conform
from ledgerlens.operators.ledger import shared_ledger
from ledgerlens.plans.sql import with_ledger
from ledgerlens.sources.tables import BankTables

LOAN_PAYMENT = "UVER"  # purpose code of loan instalment postings

REPAYMENT_COLUMNS = ("account_id BIGINT, instalment_month STRING, active_loans BIGINT, "
                     "expected_payment DECIMAL(28,2), paid_amount DECIMAL(28,2), "
                     "shortfall DECIMAL(28,2), status STRING")


def instalment_schedule(loan: DataFrame, last_month: str | None) -> DataFrame:
    """One row per loan and month it is due, up to ``last_month`` (yyyy-MM).

    The monthly instalment is ``payments``; where that is missing it is the
    principal spread evenly over the term.
    """
    due = F.coalesce(F.col("payments"), F.round(F.col("amount") / F.col("duration"), 2))
    loans = (loan.filter(F.col("account_id").isNotNull() & F.col("date").isNotNull()
                         & (F.col("duration") > 0))
             .select("account_id", "date", due.alias("due"),
                     F.explode(F.sequence(F.lit(1), F.col("duration"))).alias("_i")))
    schedule = loans.select("account_id", "due",
                            F.date_format(F.add_months("date", F.col("_i")), "yyyy-MM")
                            .alias("instalment_month"))
    if last_month is None:
        return schedule.filter(F.lit(False))
    return schedule.filter(F.col("instalment_month") <= F.lit(last_month))


def monthly_loan_payments(ledger: DataFrame) -> DataFrame:
    """Loan payments per account and posting month."""
    return (ledger.filter((F.col("k_symbol") == LOAN_PAYMENT) & F.col("account_id").isNotNull())
            .groupBy("account_id", F.date_format("date", "yyyy-MM").alias("instalment_month"))
            .agg(F.sum("amount").alias("paid")))


def repayment_status(loan: DataFrame, ledger: DataFrame) -> DataFrame:
    """Instalments due and paid per account and month, with the shortfall and a status.

    ``status`` is ``missed`` when nothing was paid, ``short`` when less than
    due was paid and ``paid`` otherwise.
    """
    (last,) = ledger.agg(F.date_format(F.max("date"), "yyyy-MM")).first()
    due = (instalment_schedule(loan, last)
           .groupBy("account_id", "instalment_month")
           .agg(F.count(F.lit(1)).alias("active_loans"), F.sum("due").alias("expected_payment")))
    paid = F.coalesce(F.col("paid"), F.lit(0))
    return (due.join(monthly_loan_payments(ledger), ["account_id", "instalment_month"], "left")
            .withColumn("paid_amount", paid)
            .withColumn("shortfall", F.greatest(F.col("expected_payment") - paid, F.lit(0)))
            .withColumn("status", F.when(paid == 0, "missed")
                        .when(paid < F.col("expected_payment"), "short").otherwise("paid")))


def loan_repayment_tracking(spark: SparkSession, base: str) -> DataFrame:
    """Monthly instalments due against loan payments received, per borrowing account."""
    t = BankTables(spark, base)
    ledger = shared_ledger(t.trans, ("account_id", "date", "amount", "k_symbol"))
    return conform(repayment_status(t.loan, ledger), REPAYMENT_COLUMNS)


def arrears_stages(loan: DataFrame, payments: DataFrame, last_month: str) -> DataFrame:
    """Each loan's stage of arrears at every month's end, from its grant to ``last_month`` (yyyy-MM).

    An instalment is covered once the payments reach it. This is compared by multiplication, so no division rounds.
    A payment from before the grant month counts from that month on. The window holds a loan's months only.
    """
    last = month_index(F.lit(f"{last_month}-01").cast("date"))
    loans = (loan.where("amount > 0 AND duration > 0").select("loan_id", "amount", "duration", month_index("date").alias("granted"))
             .where(F.col("granted") <= last))
    paid = (payments.dropDuplicates(["payment_id"]).where("loan_id IS NOT NULL")
            .groupBy("loan_id", month_index("date").alias("month")).agg(F.sum("amount").alias("paid")))
    moved = (loans.select("loan_id", "granted").join(paid, "loan_id").select(
        "loan_id", F.greatest("month", "granted").alias("month"), "paid").groupBy("loan_id", "month").agg(F.sum("paid").alias("paid")))
    so_far = Window.partitionBy("loan_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    ends = (loans.withColumn("month", F.explode(F.sequence("granted", last))).join(moved, ["loan_id", "month"], "left")
            .withColumn("paid", F.coalesce(F.sum("paid").over(so_far), F.lit(0)))
            .withColumn("due", F.least(F.col("month") - F.col("granted"), F.col("duration"))))
    covers = lambda missing: F.col("paid") * F.col("duration") >= F.col("amount") * (F.col("due") - missing)
    return ends.withColumn("stage", F.when(F.col("paid") >= F.col("amount"), "Repaid").when(covers(0), "Current")
                           .when(covers(1), "Missed 1").when(covers(2), "Missed 2").otherwise("Missed 3+"))


def loan_arrears_migration(spark: SparkSession, base: str, last_month: str = "2025-06") -> DataFrame:
    """Loans that moved between stages of arrears from one month's end to the next, with their share of the stage left."""
    t = BankTables(spark, base)
    before = Window.partitionBy("loan_id").orderBy("month")
    moves = (arrears_stages(t.loan, t.loan_payment, last_month).withColumn("from_stage", F.lag("stage").over(before))
             .where("from_stage <> 'Repaid'")
             .groupBy("month", "from_stage", F.col("stage").alias("to_stage"))
             .agg(F.count(F.lit(1)).alias("loans"), F.sum("amount").alias("principal")))
    df = (moves.withColumn("share", F.col("loans") / F.sum("loans").over(Window.partitionBy("month", "from_stage")))
          .withColumn("month", month_name("month")))
    return conform(df, "month STRING, from_stage STRING, to_stage STRING, loans BIGINT, principal DECIMAL(28,2), share DOUBLE")


# Reference SQL for the jobs above.
LOAN_ARREARS_MIGRATION_SQL = """
WITH ends AS (
    SELECT l.*, m AS month, least(date_diff('month', date_trunc('month', l.date), m), duration) AS due,
           coalesce((SELECT sum(p.amount) FROM (SELECT DISTINCT payment_id, loan_id, date, amount FROM loan_payment) p
                     WHERE p.loan_id = l.loan_id AND p.date < m + INTERVAL 1 MONTH), 0) AS paid
    FROM loan l, (SELECT unnest(generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2025-06-01', INTERVAL 1 MONTH)) AS m)
    WHERE l.amount > 0 AND l.duration > 0 AND m >= date_trunc('month', l.date)
),
counted AS (
    SELECT *, CAST(abs(paid) * 100 AS HUGEINT) * duration AS part, CAST(amount * 100 AS HUGEINT) AS whole FROM ends
),
covered AS (
    SELECT *, CASE WHEN paid >= 0 THEN part // whole ELSE -((part + whole - 1) // whole) END AS covered FROM counted
),
staged AS (
    SELECT *, CASE WHEN covered >= duration THEN 'Repaid' WHEN due - covered <= 0 THEN 'Current' WHEN due - covered = 1 THEN 'Missed 1'
                   WHEN due - covered = 2 THEN 'Missed 2' ELSE 'Missed 3+' END AS stage FROM covered
),
moves AS (SELECT *, lag(stage) OVER (PARTITION BY loan_id ORDER BY month) AS from_stage FROM staged)
SELECT strftime(month, '%Y-%m'), from_stage, stage, count(*), sum(amount),
       count(*) / sum(count(*)) OVER (PARTITION BY month, from_stage)
FROM moves WHERE from_stage <> 'Repaid' GROUP BY month, from_stage, stage"""

LOAN_REPAYMENT_TRACKING_SQL = with_ledger("""
SELECT d.account_id, d.instalment_month, d.active_loans, d.expected_payment,
       coalesce(p.paid, 0) AS paid_amount,
       greatest(d.expected_payment - coalesce(p.paid, 0), 0) AS shortfall,
       CASE WHEN coalesce(p.paid, 0) = 0 THEN 'missed'
            WHEN coalesce(p.paid, 0) < d.expected_payment THEN 'short'
            ELSE 'paid' END AS status
FROM due d LEFT JOIN paid p USING (account_id, instalment_month)""", """
last AS (SELECT strftime(max(date), '%Y-%m') AS m FROM ledger)""", """
schedule AS (
    SELECT account_id, coalesce(payments, round(amount / duration, 2)) AS due,
           strftime(date + to_months(i), '%Y-%m') AS instalment_month
    FROM (SELECT *, unnest(generate_series(1, duration)) AS i FROM loan
          WHERE account_id IS NOT NULL AND date IS NOT NULL AND duration > 0))""", """
due AS (
    SELECT account_id, instalment_month, count(*) AS active_loans, sum(due) AS expected_payment
    FROM schedule WHERE instalment_month <= (SELECT m FROM last)
    GROUP BY account_id, instalment_month)""", """
paid AS (
    SELECT account_id, strftime(date, '%Y-%m') AS instalment_month, sum(amount) AS paid
    FROM ledger WHERE k_symbol = 'UVER' AND account_id IS NOT NULL
    GROUP BY 1, 2)""")
