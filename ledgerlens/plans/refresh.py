"""Figures kept current while the feed arrives: the stored account summary, and how monthly totals changed later.

A correction replaces an earlier version of its posting. Counts and sums follow by subtracting the old version and adding
the new one. A highest or lowest balance can't be subtracted, so each account keeps its few highest and lowest balances
in order: when one goes, the next takes its place. Only an account that loses all of them is looked up in the ledger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.codes import CREDIT, DEBIT, OUTFLOW_TYPES
from ledgerlens.functions.demographics import month_index, month_name
from ledgerlens.functions.shape import conform
from ledgerlens.operators.keyed import KeyedTable
from ledgerlens.operators.merge import applied_batches, read_batches, record_batch, write_batch
from ledgerlens.plans.spending import ACCOUNT_SUMMARY_COLUMNS
from ledgerlens.sources.storage import fresh_path, reliable_checkpoint
from ledgerlens.sources.tables import MONEY, TRANS, BankTables

KEPT = 8  # balances kept in order at each end
_POSTING = T.StructType([TRANS[c] for c in ("trans_id", "account_id", "type", "amount", "balance", "loaded_at")])
_ENDS = {"lowest": 1, "highest": -1}  # values are balances times this, so that the smallest value comes first
_BALANCES = T.ArrayType(T.StructType([T.StructField("value", MONEY), T.StructField("n", T.LongType())]))
_STATE = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("revision", T.LongType()),
    T.StructField("postings", T.LongType()),
    T.StructField("inflow", T.DecimalType(28, 2)),
    T.StructField("outflow", T.DecimalType(28, 2)),
    *(T.StructField(*field) for end in _ENDS for field in ((end, _BALANCES), (f"{end}_border", MONEY))),
])
REFRESH_COLUMNS = ("batch_month STRING, arrivals BIGINT, accounts_changed BIGINT, accounts BIGINT, total_inflows BIGINT, "
                   "total_outflows BIGINT")


def utc_day(moment: str) -> Column:
    """The calendar day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))


def arrival_months(trans: DataFrame) -> list[dt.date]:
    """First days of the calendar months (UTC) in which rows arrived, in order."""
    return sorted(r[0] for r in trans.select(F.trunc(utc_day("loaded_at"), "month")).distinct().collect() if r[0])


def _arrived_in(trans: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Rows that arrived from month ``first`` to month ``last``, as a range that the scan can skip files by."""
    moment = lambda day: F.timestamp_seconds(F.lit((day - dt.date(1970, 1, 1)).days * 86400))
    return trans.where((F.col("loaded_at") >= moment(first))
                       & (F.col("loaded_at") < moment((last + dt.timedelta(days=31)).replace(day=1))))


def _shown(highest: Column, lowest: Column) -> Column:
    """What the summary shows of an account: NULL if it has no postings."""
    return F.when(F.col("postings") > 0, F.struct(
        F.col("postings").alias("total_transactions"), F.round("inflow").cast("bigint").alias("total_inflows"),
        F.round("outflow").cast("bigint").alias("total_outflows"), (-highest).alias("latest_balance"), lowest.alias("min_balance")))


class AccountSummary:
    """The account summary stored at ``path``, with the valid ledger it is derived from."""

    def __init__(self, spark: SparkSession, path: str, kept: int = KEPT):
        self.kept = kept
        self.ledger = KeyedTable(spark, f"{path}/ledger", _POSTING, "trans_id", [F.col("loaded_at").desc()])
        self.accounts = KeyedTable(spark, f"{path}/accounts", _STATE, "account_id", [F.col("revision").desc()])

    def read(self) -> DataFrame:
        """One row per account with postings."""
        first = lambda end: F.get(end, F.lit(0))["value"]
        shown = self.accounts.read().select("account_id", _shown(first("highest"), first("lowest")).alias("shown"))
        return conform(shown.where("shown IS NOT NULL").select("account_id", "shown.*"), ACCOUNT_SUMMARY_COLUMNS)

    def _changes(self, arrivals: DataFrame, label: str) -> DataFrame:
        """Versions of postings by the month that brings them (``n`` = 1) and the month that replaces them (``n`` = -1)."""
        new = arrivals.dropDuplicates(["trans_id", "loaded_at"]).withColumn("month", month_index(utc_day("loaded_at")))
        old = self.ledger.touched(arrivals, label).join(arrivals.select("trans_id"), "trans_id", "left_semi")
        versions = new.unionByName(old, allowMissingColumns=True)
        posting = Window.partitionBy("trans_id")
        stored_at = F.max(F.when(F.col("month").isNull(), F.col("loaded_at"))).over(posting)
        live = (versions.withColumn("stored_at", stored_at)
                .where("month IS NULL OR stored_at IS NULL OR loaded_at > stored_at")
                .withColumn("replaced", F.lead("month").over(posting.orderBy("loaded_at", F.col("month").asc_nulls_first()))))
        code, zero = F.upper(F.trim("type")), F.lit(0).cast(MONEY)
        return (live.where("account_id IS NOT NULL")
                .select("account_id", "balance", F.coalesce(F.when(code == CREDIT, F.col("amount")), zero).alias("credit"),
                        F.coalesce(F.when(code == DEBIT, F.col("amount")), zero).alias("debit"),
                        F.inline(F.array(F.struct("month", F.lit(1).alias("n")),
                                         F.struct(F.col("replaced").alias("month"), F.lit(-1).alias("n")))))
                .where("month IS NOT NULL"))

    @staticmethod
    def _by_end(postings: DataFrame) -> DataFrame:
        return postings.where("balance IS NOT NULL").select("account_id", "month", "n", F.inline(F.array(*(
            F.struct(F.lit(end).alias("end"), (F.col("balance") * sign).cast(MONEY).alias("value"))
            for end, sign in _ENDS.items())))).groupBy("account_id", "end", "value", "month").agg(F.sum("n").alias("n"))

    def _histories(self, changes: DataFrame, before: DataFrame, balances: DataFrame, start: int) -> DataFrame:
        """Each account's figures after every month that changes it, and before the first (month ``start``).

        A balance that stays counts from its month on, as a running minimum. One that goes again is written out for
        the months it was there, which are few.
        """
        of_value = Window.partitionBy("account_id", "end", "value").orderBy("month")
        runs = (balances.withColumn("there", F.sum("n").over(of_value)).withColumn("until", F.lead("month").over(of_value))
                .where("there > 0"))
        months = F.when(F.col("until").isNull(), F.array("month")).otherwise(F.sequence("month", F.col("until") - 1))
        runs = runs.select("account_id", "end", "value", "until", F.explode(months).alias("month"))
        totals = changes.select("account_id", "month", "n", (F.col("credit") * F.col("n")).alias("credit"),
                                (F.col("debit") * F.col("n")).alias("debit")).unionByName(before.select(
            "account_id", F.lit(start).alias("month"), F.col("postings").alias("n"), F.col("inflow").alias("credit"),
            F.col("outflow").alias("debit")))
        lowest = lambda end, stays: F.min(F.when((F.col("end") == end) & (F.col("until").isNull() == stays), F.col("value")))
        by_month = totals.unionByName(runs, allowMissingColumns=True).groupBy("account_id", "month").agg(
            *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n", "credit", "debit")),
            *(lowest(end, stays).alias(f"{end}_{stays}") for end in _ENDS for stays in (True, False)))
        account = Window.partitionBy("account_id").orderBy("month")
        so_far = account.rowsBetween(Window.unboundedPreceding, 0)
        figures = by_month.select(
            "account_id", "month", F.sum("n").over(so_far).alias("postings"), F.sum("credit").over(so_far).alias("inflow"),
            F.sum("debit").over(so_far).alias("outflow"),
            *(F.least(f"{end}_False", F.min(f"{end}_True").over(so_far)).alias(f"{end}_value") for end in _ENDS))
        return (figures.withColumn("shown", _shown(F.col("highest_value"), F.col("lowest_value")))
                .withColumn("was", F.lag("shown").over(account)).withColumn("latest", F.lead("month").over(account).isNull()))

    def _kept_balances(self, balances: DataFrame) -> DataFrame:
        """Each account's first values from both ends, one more than are kept.

        A busy account is cut to its first rows before they are brought together.
        """
        first = Window.partitionBy("account_id", "end").orderBy("value")
        few = (balances.groupBy("account_id", "end", "value").agg(F.sum("n").alias("n")).where("n > 0")
               .withColumn("place", F.row_number().over(first)).where(F.col("place") <= self.kept + 1))
        return few.groupBy("account_id").agg(*(
            F.sort_array(F.collect_list(F.when(F.col("end") == end, F.struct("value", "n")))).alias(end) for end in _ENDS))

    def apply(self, arrivals: DataFrame, start: int, label: str) -> DataFrame:
        """Bring the summary up to date with one or more months of arrivals, all later than month ``start``.

        Returns what each month changed: ``month``, ``accounts_changed``, and by how much the table's number of rows and
        sums grew. Arrivals that come again change nothing. ``label`` names the call, so that one that was stopped can be repeated.
        """
        arrivals = arrivals.select(*_POSTING.names)
        changes = self._changes(arrivals, label).persist()
        before = (self.accounts.touched(changes, label)
                  .join(changes.select("account_id"), "account_id", "left_semi").persist())
        kept = [before.select("account_id", F.lit(start).alias("month"), F.lit(end).alias("end"), F.inline(end)) for end in _ENDS]
        balances = self._by_end(changes).unionByName(kept[0]).unionByName(kept[1])
        history = self._histories(changes, before, balances, start).persist()

        # Beyond its border, an account's list of balances is not whole. If it has run out, all balances are needed.
        borders = before.select("account_id", *(f"{end}_border" for end in _ENDS))
        ran_out = " OR ".join(f"({end}_border IS NOT NULL AND ({end}_value IS NULL OR {end}_value > {end}_border))" for end in _ENDS)
        short = history.where("postings > 0").join(borders.where(
            " OR ".join(f"{end}_border IS NOT NULL" for end in _ENDS)), "account_id").where(ran_out).select("account_id").distinct()
        if not short.isEmpty():
            own = (self.ledger.stored_before(label).join(short, "account_id", "left_semi")
                   .select("account_id", "balance", F.lit(start).alias("month"), F.lit(1).alias("n")))
            balances = (balances.where(F.col("month") > start).unionByName(self._by_end(own))
                        .unionByName(balances.where(F.col("month") == start).join(short, "account_id", "left_anti")))
            borders = borders.join(short, "account_id", "left_anti")
            history = self._histories(changes, before, balances, start)

        rows = (history.where("latest").join(self._kept_balances(balances), "account_id", "left").join(borders, "account_id", "left")
                .join(before.select("account_id", "revision"), "account_id", "left")
                .withColumn("revision", F.coalesce("revision", F.lit(0)) + 1))
        for end in _ENDS:
            border = F.col(f"{end}_border")
            rows = (rows.withColumn(end, F.filter(F.coalesce(end, F.array()), lambda x: border.isNull() | (x["value"] <= border)))
                    .withColumn(f"{end}_border", F.when(F.size(end) > self.kept, F.get(end, F.lit(self.kept - 1))["value"])
                                .otherwise(border))
                    .withColumn(end, F.slice(end, 1, self.kept)))
        grown = lambda c: F.sum(F.coalesce(f"shown.{c}", F.lit(0)) - F.coalesce(f"was.{c}", F.lit(0))).alias(c)
        one = lambda c: F.col(c).isNotNull().cast("int")
        report = reliable_checkpoint(history.where(F.col("month") > start).groupBy("month").agg(
            F.count_if(~F.col("shown").eqNullSafe(F.col("was"))).alias("accounts_changed"),
            F.sum(one("shown") - one("was")).alias("accounts"), grown("total_inflows"), grown("total_outflows")))
        rows = reliable_checkpoint(rows.select(*(F.col(f.name).cast(f.dataType) for f in _STATE)))
        self.ledger.merge(arrivals, label)
        self.accounts.merge(rows, label)
        for used in (history, before, changes):
            used.unpersist()
        return report


def refresh_summary(trans: DataFrame, path: str, kept: int = KEPT) -> DataFrame:
    """Apply the months of the feed that the summary at ``path`` lacks, and return the report of all months.

    A backlog is applied in one pass that still tells its months apart. The latest month may still be filling, so it has
    a pass of its own, and the next run applies it again. A pass is named by its first month: one that was stopped
    is repeated from the same state, even if more months have come since.
    """
    spark, summary = trans.sparkSession, AccountSummary(trans.sparkSession, path, kept)
    done = max(applied_batches(spark, f"{path}/progress"), default="")
    todo = [m for m in arrival_months(trans) if f"{m:%Y-%m}" > done]
    for months in filter(None, (todo[:-1], todo[-1:])):
        arrivals, label = _arrived_in(trans, months[0], months[-1]), f"{months[0]:%Y-%m}"
        changed = summary.apply(arrivals, months[0].year * 12 + months[0].month - 2, label)
        counted = (arrivals.select("trans_id", "loaded_at").distinct()
                   .groupBy(month_index(utc_day("loaded_at")).alias("month")).agg(F.count(F.lit(1)).alias("arrivals")))
        write_batch(counted.join(changed, "month", "left").fillna(0), f"{path}/report", label)
        if months[-1] != todo[-1]:
            record_batch(spark, f"{path}/progress", f"{months[-1]:%Y-%m}")
    steps = read_batches(spark, f"{path}/report", T.StructType.fromDDL(
        "month INT, arrivals BIGINT, accounts_changed BIGINT, accounts BIGINT, total_inflows BIGINT, total_outflows BIGINT"))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)  # a row per month
    return conform(steps.withColumns({c: F.sum(c).over(so_far) for c in ("accounts", "total_inflows", "total_outflows")})
                   .withColumn("batch_month", month_name("month")), REFRESH_COLUMNS)


def incremental_summary_refresh(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Keep the stored account summary current as months of the feed arrive, and report what each month changed."""
    return refresh_summary(BankTables(spark, base).trans, out or fresh_path(spark, "account_summary"))


def monthly_flow_revisions(spark: SparkSession, base: str, reports: int = 13) -> DataFrame:
    """Each month's totals as reports at the following month starts showed them, beside the final ones.

    A version of a posting counts from the first report after its arrival until the first one after the next version's.
    Both are written as differences, summed per month and report, and added up along the reports.
    """
    arrivals = Window.partitionBy("trans_id").orderBy("loaded_at")
    versions = (BankTables(spark, base).trans.select("trans_id", "loaded_at", "date", "type", "amount")
                .dropDuplicates(["trans_id", "loaded_at"])
                .withColumn("arrived", month_index(utc_day("loaded_at")))
                .withColumn("replaced", F.lead("arrived").over(arrivals))
                .withColumn("month", month_index("date")).where("month IS NOT NULL"))
    report = lambda arrived: F.greatest(F.col(arrived) - F.col("month"), F.lit(0))
    code = F.upper(F.trim("type"))
    steps = versions.select(
        "month", F.when(code == CREDIT, F.col("amount")).alias("in"), F.when(code.isin(*OUTFLOW_TYPES), F.col("amount")).alias("out"),
        F.inline(F.array(F.struct(report("arrived").alias("later"), F.lit(1).alias("n")),
                         F.struct(F.when(F.col("replaced").isNotNull(), report("replaced")).alias("later"), F.lit(-1).alias("n")))))
    steps = (steps.where("later IS NOT NULL").groupBy("month", F.least("later", F.lit(reports)).alias("later"))
             .agg(F.sum("n").alias("postings"), F.sum(F.col("in") * F.col("n")).alias("inflow"),
                  F.sum(F.col("out") * F.col("n")).alias("outflow")))
    grid = steps.select("month").distinct().withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(reports))))
    so_far = Window.partitionBy("month").orderBy("later").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("month")
    added = lambda c, frame: F.coalesce(F.sum(c).over(frame), F.lit(0))
    names = ("postings", "inflow", "outflow")
    df = grid.join(steps, ["month", "later"], "left").select(
        month_name("month").alias("posting_month"),
        F.col("later").alias("months_later"), *(added(c, so_far).alias(c) for c in names),
        *(added(c, whole).alias(f"final_{c}") for c in names)).where(F.col("months_later") < reports)
    return conform(df, "posting_month STRING, months_later INT, postings BIGINT, inflow DECIMAL(28,2), outflow DECIMAL(28,2), "
                       "final_postings BIGINT, final_inflow DECIMAL(28,2), final_outflow DECIMAL(28,2)")


# Reference SQL for the jobs above.
_MONTH_OF_ARRIVAL = "strftime(make_timestamp(epoch_us(loaded_at)), '%Y-%m')"

INCREMENTAL_SUMMARY_REFRESH_SQL = f"""
WITH arrived AS (SELECT *, {_MONTH_OF_ARRIVAL} AS m FROM trans),
batches AS (SELECT m, row_number() OVER (ORDER BY m) AS k, arrivals
            FROM (SELECT m, count(DISTINCT (trans_id, loaded_at)) AS arrivals FROM arrived GROUP BY m)),
known AS (
    SELECT b.k, t.* FROM batches b JOIN arrived t ON t.m <= b.m
    QUALIFY row_number() OVER (PARTITION BY b.k, t.trans_id ORDER BY t.loaded_at DESC) = 1
),
summary AS (
    SELECT k, account_id, count(*) AS n,
           CAST(round(coalesce(sum(amount) FILTER (upper(trim(type)) = 'PRIJEM'), 0)) AS BIGINT) AS inflows,
           CAST(round(coalesce(sum(amount) FILTER (upper(trim(type)) = 'VYDAJ'), 0)) AS BIGINT) AS outflows,
           max(balance) AS highest, min(balance) AS lowest
    FROM known WHERE account_id IS NOT NULL GROUP BY k, account_id
),
changed AS (
    SELECT coalesce(a.k, b.k + 1) AS k, count(*) AS n
    FROM summary a FULL JOIN summary b ON a.k = b.k + 1 AND a.account_id = b.account_id
    WHERE (a.n, a.inflows, a.outflows, a.highest, a.lowest) IS DISTINCT FROM (b.n, b.inflows, b.outflows, b.highest, b.lowest)
    GROUP BY 1
)
SELECT b.m, any_value(b.arrivals), coalesce(any_value(c.n), 0), count(s.account_id), coalesce(sum(s.inflows), 0),
       coalesce(sum(s.outflows), 0)
FROM batches b LEFT JOIN changed c ON c.k = b.k LEFT JOIN summary s ON s.k = b.k
GROUP BY b.m"""

MONTHLY_FLOW_REVISIONS_SQL = """
WITH reports AS (
    SELECT month, later, CAST(month + to_months(CAST(later AS INT) + 1) AS TIMESTAMP) AS moment
    FROM (SELECT DISTINCT date_trunc('month', date) AS month FROM trans), range(14) r(later)
),
known AS (
    SELECT r.later, r.month, t.* FROM reports r
    JOIN (SELECT DISTINCT trans_id, date_trunc('month', date) AS month FROM trans) p ON p.month = r.month
    JOIN trans t ON t.trans_id = p.trans_id AND (r.later = 13 OR epoch_us(t.loaded_at) < epoch_us(r.moment))
    QUALIFY row_number() OVER (PARTITION BY r.month, r.later, t.trans_id ORDER BY t.loaded_at DESC) = 1
),
totals AS (
    SELECT r.month, r.later, count(k.trans_id) AS postings,
           coalesce(sum(k.amount) FILTER (upper(trim(k.type)) = 'PRIJEM'), 0) AS inflow,
           coalesce(sum(k.amount) FILTER (upper(trim(k.type)) IN ('VYDAJ', 'VYBER')), 0) AS outflow
    FROM reports r LEFT JOIN known k ON k.month = r.month AND k.later = r.later AND date_trunc('month', k.date) = r.month
    GROUP BY r.month, r.later
)
SELECT strftime(a.month, '%Y-%m'), a.later, a.postings, a.inflow, a.outflow, f.postings, f.inflow, f.outflow
FROM totals a JOIN totals f ON f.month = a.month AND f.later = 13 WHERE a.later < 13"""
