"""Clusters against repeated k-means trials in numpy, and silence scores against what happened."""

from __future__ import annotations

import numpy as np
import duckdb
from pyspark.sql import functions as F

from paths import data_root
from test_model import _auc
from ledgerlens.operators.ledger import current_ledger
from ledgerlens.plans.behavior import CLUSTER_COORDINATES, behavior_clusters, cluster_accounts, silence_scores, silent_account_forecast
from ledgerlens.sources.tables import BankTables


def _distances(points, centres):
    return ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)


def _least_cost(points, k=4, trials=20):
    rng, best = np.random.default_rng(1), np.inf
    for _ in range(trials):
        centres = points[rng.choice(len(points), k, replace=False)]
        for _ in range(100):
            own = _distances(points, centres).argmin(axis=1)
            centres = np.array([points[own == c].mean(axis=0) if (own == c).any() else centres[c] for c in range(k)])
        best = min(best, _distances(points, centres).min(axis=1).sum())
    return best


def test_clusters_are_tight_and_numbered_by_activity(spark):
    rows = behavior_clusters(spark, str(data_root() / "sf0.01")).toPandas()
    points = np.log1p(np.maximum(rows[list(CLUSTER_COORDINATES)].astype(float).to_numpy(), 0))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    own = rows["cluster"].to_numpy() - 1
    means = np.array([points[own == c].mean(axis=0) for c in range(4)])
    apart = _distances(points, means)
    assert (apart.argmin(axis=1) == own).mean() >= 0.99
    assert apart[np.arange(len(own)), own].sum() <= 1.1 * _least_cost(points)
    assert list(rows.groupby("cluster")["total_transactions"].mean().sort_values(ascending=False).index) == [1, 2, 3, 4]


def test_clusters_of_few_points(spark):
    schema = "account_id bigint, total_transactions bigint, inflow decimal(28,2), outflow decimal(28,2), days_silent int"
    habits = spark.createDataFrame([(1, 5, None, None, 3), (2, 5, None, None, 3), (3, 90, None, None, -2)], schema).fillna(0)
    assert {r.account_id: r.cluster for r in cluster_accounts(habits).collect()} == {1: 2, 2: 2, 3: 1}
    one = cluster_accounts(habits.where("account_id = 1")).collect()
    assert [r.cluster for r in one] == [1]
    assert cluster_accounts(habits.limit(0)).count() == 0


def test_silence_scores_rank_the_accounts_that_stopped(spark):
    base = data_root() / "sf0.1"
    scores = {r.account_id: r.silence_score for r in silent_account_forecast(spark, str(base)).collect()}
    active, silent = (set(a for a, in duckdb.sql(f"""
        SELECT DISTINCT account_id FROM (
            SELECT * FROM read_parquet('{base}/trans.parquet')
            QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY loaded_at DESC) = 1)
        WHERE date BETWEEN {span}""").fetchall()) for span in (
            "DATE '2024-07-01' AND DATE '2024-12-31'", "DATE '2025-01-01' AND DATE '2025-06-30'"))
    known = {a for a, in duckdb.sql(f"SELECT account_id FROM read_parquet('{base}/account.parquet')").fetchall()}
    assert set(scores) == active & known
    assert all(0 <= s <= 1 for s in scores.values())
    assert _auc(list(scores.values()), [a not in silent for a in scores]) >= 0.75


def test_later_postings_do_not_change_silence_scores(spark):
    ledger = current_ledger(BankTables(spark, str(data_root() / "sf0.01")).trans)
    scores = lambda rows: {r.account_id: round(r.silence_score, 6) for r in silence_scores(rows).collect()}
    assert scores(ledger) == scores(ledger.where(F.col("date") < "2025-01-01"))
