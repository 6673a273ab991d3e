"""The default model scores every loan, in [0, 1], with held-out AUC of at least 0.65."""

from __future__ import annotations

import duckdb

from paths import data_root
from ledgerlens.plans.model import loan_default_model


def _auc(scores, labels):
    """Area under the ROC curve by the rank-sum rule, ties counted half."""
    pairs = sorted(zip(scores, labels))
    ranks, i = {}, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        for k in range(i, j):
            ranks[k] = (i + j + 1) / 2
        i = j
    pos = sum(1 for _, y in pairs if y)
    neg = len(pairs) - pos
    rank_sum = sum(ranks[k] for k, (_, y) in enumerate(pairs) if y)
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


def test_held_out_auc_and_coverage(spark):
    base = data_root() / "sf0.1"
    scored = {r.loan_id: r.default_score for r in loan_default_model(spark, str(base)).collect()}
    loans = duckdb.sql(f"SELECT loan_id, upper(trim(status)) AS s FROM read_parquet('{base}/loan.parquet')").fetchall()
    assert set(scored) == {l for l, _ in loans}
    assert all(0.0 <= v <= 1.0 for v in scored.values())
    labelled = [(scored[l], s in ("B", "D")) for l, s in loans if s in ("A", "B", "C", "D")]
    assert len(labelled) >= 500
    assert _auc([s for s, _ in labelled], [y for _, y in labelled]) >= 0.65


def test_auc_helper():
    assert _auc([0.1, 0.2, 0.8, 0.9], [False, False, True, True]) == 1.0
    assert _auc([0.5, 0.5], [False, True]) == 0.5
