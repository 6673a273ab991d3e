"""What accounts' posting behaviour says: clusters found in it, and who is about to fall silent.

Both jobs reduce the ledger to a few figures per account before Spark ML sees it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.codes import CREDIT, OUTFLOW_TYPES
from ledgerlens.functions.demographics import as_date
from ledgerlens.functions.shape import conform
from ledgerlens.operators.ledger import current_ledger
from ledgerlens.sources.storage import reliable_checkpoint
from ledgerlens.sources.tables import BankTables

AS_OF = "2025-06-30"
CLUSTERS = 4
STARTS = 5  # k-means runs from different starts, of which the tightest counts
CLUSTER_COORDINATES = ("total_transactions", "inflow", "outflow", "days_silent")

CUTOFF = "2025-01-01"
HORIZON_MONTHS = 6
TRAINING_PERIODS = 4
SILENCE_FEATURES = ("log_days_silent", "log_recent", "log_half_year", "log_year", "log_gap", "silent_to_gap", "log_days_open")


def account_habits(ledger: DataFrame, as_of=AS_OF) -> DataFrame:
    """Per account: postings, money in and out, and days since the last posting."""
    total = lambda *types: F.coalesce(F.sum(F.when(F.col("type").isin(*types), F.col("amount"))), F.lit(0))
    return (ledger.where("account_id IS NOT NULL").groupBy("account_id")
            .agg(F.count(F.lit(1)).alias("total_transactions"), total(CREDIT).alias("inflow"),
                 total(*OUTFLOW_TYPES).alias("outflow"), F.date_diff(as_date(as_of), F.max("date")).alias("days_silent")))


def cluster_accounts(habits: DataFrame, k: int = CLUSTERS) -> DataFrame:
    """Add ``cluster``: 1 to ``k``, numbered by falling mean of ``total_transactions``.

    Accounts are points of log-scaled, standardised figures. Up to ``k`` different points are a
    cluster each, and an empty table stays empty.
    """
    coordinates = [f"_{c}" for c in CLUSTER_COORDINATES]
    rows = reliable_checkpoint(habits.select(
        "*", *[F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(f"_{c}") for c in CLUSTER_COORDINATES]))
    if rows.select(*coordinates).distinct().limit(k + 1).count() <= k:
        found = rows.select(*habits.columns, F.xxhash64(*coordinates).alias("_found"))
    else:
        scaling = Pipeline(stages=[VectorAssembler(inputCols=coordinates, outputCol="_raw"),
                                   StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)])
        scaled = reliable_checkpoint(scaling.fit(rows).transform(rows).select(*habits.columns, "features"))
        # More start steps than usual, so that k different centres are found among many equal points.
        fits = [KMeans(k=k, seed=seed, initSteps=10, maxIter=200, tol=1e-6, predictionCol="_found").fit(scaled)
                for seed in range(STARTS)]
        found = min(fits, key=lambda m: m.summary.trainingCost).transform(scaled).drop("features")
    # One row per cluster.
    busiest = Window.orderBy(F.desc("_mean"), "_found")
    numbers = found.groupBy("_found").agg(F.avg("total_transactions").alias("_mean")).select(
        "_found", F.row_number().over(busiest).alias("cluster"))
    return found.join(F.broadcast(numbers), "_found").drop("_found")


def behavior_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Accounts in four clusters by how recently, how often and with how much money they post."""
    clusters = cluster_accounts(account_habits(current_ledger(BankTables(spark, base).trans)))
    return conform(clusters, "account_id BIGINT, total_transactions BIGINT, inflow DECIMAL(28,2), "
                             "outflow DECIMAL(28,2), days_silent INT, cluster INT")


def _months_before(day: dt.date, months: int) -> dt.date:
    """The first of the month ``months`` earlier."""
    index = day.year * 12 + day.month - 1 - months
    return dt.date(index // 12, index % 12 + 1, 1)


def silence_examples(ledger: DataFrame, days: list[dt.date]) -> DataFrame:
    """For each of ``days``, the accounts active in the half year before it, with features and outcome.

    ``silent`` is 1 if the account has no posting in the half year from that day on. Features only use
    postings before the day. ``days`` are firsts of months.
    """
    daily = ledger.where("account_id IS NOT NULL").groupBy("account_id", "date").agg(F.count(F.lit(1)).alias("n"))
    seen = daily.select("account_id", "date", "n", F.explode(F.array(*map(F.lit, days))).alias("day"))
    seen = seen.where(F.col("date") < F.add_months("day", HORIZON_MONTHS))
    before = F.col("date") < F.col("day")
    ago = F.date_diff("day", "date")
    within = lambda n: F.coalesce(F.sum(F.when(before & (ago <= n), F.col("n"))), F.lit(0))
    per_account = seen.groupBy("account_id", "day").agg(
        F.max(F.when(before, F.col("date"))).alias("last"), F.min(F.when(before, F.col("date"))).alias("first"),
        F.count_if(before).alias("posting_days"), F.count_if(~before).alias("later"),
        within(60).alias("recent"), within(183).alias("half_year"), within(365).alias("year"))
    silent_days, open_days = F.date_diff("day", "last"), F.date_diff("day", "first")
    gap = open_days / F.col("posting_days")  # usual days between postings
    return (per_account.where(F.col("last") >= F.add_months("day", -HORIZON_MONTHS))
            .select("account_id", "day", (F.col("later") == 0).cast("double").alias("silent"),
                    F.log1p(silent_days).alias("log_days_silent"), F.log1p("recent").alias("log_recent"),
                    F.log1p("half_year").alias("log_half_year"), F.log1p("year").alias("log_year"),
                    F.log1p(gap).alias("log_gap"), F.log1p(silent_days / gap).alias("silent_to_gap"),
                    F.log1p(open_days).alias("log_days_open")))


def silence_scores(ledger: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """``account_id`` and ``silence_score`` of the accounts active in the half year before ``cutoff``.

    The model learns from earlier half years whose outcome was known by the cutoff. Later postings are
    left out before anything else is done. With only one outcome to learn from, its share is the score.
    """
    day = dt.date.fromisoformat(cutoff)
    days = [_months_before(day, HORIZON_MONTHS * k) for k in range(TRAINING_PERIODS + 1)]
    examples = reliable_checkpoint(silence_examples(ledger.where(F.col("date") < F.lit(day)), days))
    past, now = examples.where(F.col("day") < F.lit(day)), examples.where(F.col("day") == F.lit(day))
    seen = past.agg(F.avg("silent").alias("share"), F.countDistinct("silent").alias("outcomes")).first()
    if seen["outcomes"] < 2:
        return now.select("account_id", F.lit(float(seen["share"] or 0.0)).alias("silence_score"))
    model = Pipeline(stages=[VectorAssembler(inputCols=list(SILENCE_FEATURES), outputCol="features"),
                             LogisticRegression(labelCol="silent", regParam=0.001)]).fit(past)
    return model.transform(now).select("account_id", vector_to_array("probability")[1].alias("silence_score"))


def silent_account_forecast(spark: SparkSession, base: str) -> DataFrame:
    """How likely each active account is to stop posting in the next six months."""
    t = BankTables(spark, base)
    scores = silence_scores(current_ledger(t.trans)).join(t.account.select("account_id"), "account_id", "left_semi")
    return conform(scores, "account_id BIGINT, silence_score DOUBLE")
