"""Loan default scoring: learn from finished and running loans who falls into arrears.

Features come from the borrowing account's ledger (penalty interest, overdrawn
postings, balances, money in and out) and the loan itself (size, term,
instalment against income); the loan status is only the label. A logistic
regression from Spark ML is fitted on standardised features.

Every labelled loan is scored by a model that did not see it: loans are
split into folds by a hash of ``loan_id`` and each fold is scored by the
model fitted on the others. Loans without a usable status are scored by the
model fitted on all labelled loans. Feature building is one aggregation of
the ledger per account and a key join to the loans; fitting runs
distributed iterations over the loan rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.codes import CREDIT, OUTFLOW_TYPES
from ledgerlens.functions.shape import conform
from ledgerlens.operators.ledger import current_ledger
from ledgerlens.sources.storage import reliable_checkpoint
from ledgerlens.sources.tables import BankTables

FOLDS = 5
FEATURES = ("log_amount", "duration", "payment_to_income", "penalty_share", "negative_share",
            "outflow_to_inflow", "log_mean_balance", "min_balance_to_payment", "postings_per_month")


def account_features(ledger: DataFrame) -> DataFrame:
    """Per account: posting counts, penalty interest, overdrawn share, balances and flows."""
    is_out = F.col("type").isin(*OUTFLOW_TYPES)
    return (ledger.filter(F.col("account_id").isNotNull())
            .groupBy("account_id")
            .agg(F.count(F.lit(1)).alias("postings"),
                 F.count_if(F.col("k_symbol") == "SANKC. UROK").alias("penalties"),
                 F.count_if(F.col("balance") < 0).alias("negatives"),
                 F.avg(F.col("balance").cast("double")).alias("mean_balance"),
                 F.min(F.col("balance").cast("double")).alias("min_balance"),
                 F.sum(F.when(F.col("type") == CREDIT, F.col("amount")).cast("double")).alias("inflow"),
                 F.sum(F.when(is_out, F.col("amount")).cast("double")).alias("outflow"),
                 (F.date_diff(F.max("date"), F.min("date")) / 30.4375 + 1).alias("months")))


def loan_features(ledger: DataFrame, loan: DataFrame) -> DataFrame:
    """One row per loan with its label (NULL when the status is unusable) and features."""
    status = F.upper(F.trim("status"))
    acc = account_features(ledger)
    monthly_income = F.col("inflow") / F.col("months")
    df = (loan.select("loan_id", "account_id", "amount", "duration", "payments", status.alias("status"))
          .join(acc, "account_id", "left")
          .select("loan_id",
                  F.when(status.isin("B", "D"), 1.0).when(status.isin("A", "C"), 0.0).alias("label"),
                  F.log1p(F.col("amount").cast("double")).alias("log_amount"),
                  F.col("duration").cast("double").alias("duration"),
                  (F.col("payments").cast("double") / monthly_income).alias("payment_to_income"),
                  (F.col("penalties") / F.col("postings")).alias("penalty_share"),
                  (F.col("negatives") / F.col("postings")).alias("negative_share"),
                  (F.col("outflow") / F.col("inflow")).alias("outflow_to_inflow"),
                  (F.signum("mean_balance") * F.log1p(F.abs("mean_balance"))).alias("log_mean_balance"),
                  (F.col("min_balance") / F.col("payments").cast("double")).alias("min_balance_to_payment"),
                  (F.col("postings") / F.col("months")).alias("postings_per_month")))
    # Missing or undefined ratios (no postings, no income) become 0 after clipping extremes.
    for c in FEATURES:
        clipped = F.greatest(F.lit(-1e6), F.least(F.lit(1e6), F.col(c)))
        df = df.withColumn(c, F.when(F.isnan(F.col(c)) | F.col(c).isNull(), 0.0).otherwise(clipped))
    return df.withColumn("fold", F.pmod(F.xxhash64("loan_id"), F.lit(FOLDS)).cast("int"))


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                           elasticNetParam=0.0, maxIter=100),
    ])


def _score(model, df: DataFrame) -> DataFrame:
    return model.transform(df).select("loan_id",
                                      vector_to_array("probability")[1].alias("default_score"))


def _fit_and_score(train: DataFrame, target: DataFrame) -> DataFrame:
    """Scores of ``target`` from a model fitted on ``train``.

    A training set with a single class (tiny inputs) cannot be fitted; its
    bad-loan rate is the score instead.
    """
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("rate"),
                      F.countDistinct("label").alias("classes")).first()
    if stats["classes"] < 2:
        rate = stats["rate"] if stats["rate"] is not None else 0.5
        return target.select("loan_id", F.lit(float(rate)).alias("default_score"))
    return _score(_pipeline().fit(train), target)


def score_loans(features: DataFrame) -> DataFrame:
    """Out-of-fold scores for labelled loans, full-model scores for the rest."""
    features = reliable_checkpoint(features)
    labelled = features.filter(F.col("label").isNotNull())
    parts = []
    for k in range(FOLDS):
        parts.append(_fit_and_score(labelled.filter(F.col("fold") != k),
                                    labelled.filter(F.col("fold") == k)))
    parts.append(_fit_and_score(labelled, features.filter(F.col("label").isNull())))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def loan_default_model(spark: SparkSession, base: str) -> DataFrame:
    """A default score in [0, 1] for every loan, higher meaning more likely to go bad."""
    t = BankTables(spark, base)
    scores = score_loans(loan_features(current_ledger(t.trans), t.loan))
    return conform(scores, "loan_id BIGINT, default_score DOUBLE")
