"""Approximate queries within their stated error bounds of the exact answers."""

from __future__ import annotations

import math

import pytest

from compare import duck
from paths import data_root
from ledgerlens.plans import approx
from ledgerlens.plans.spending import GROUP_CASE
from ledgerlens.plans.sql import with_ledger

FOLDERS = ("sf0.01", "odd")


def _rank_span(con, values_sql, value):
    """(lowest, highest) ascending rank that ``value`` can take among the values."""
    below, upto = con.execute(
        f"SELECT count(*) FILTER (WHERE v < ?), count(*) FILTER (WHERE v <= ?) FROM ({values_sql})",
        [value, value]).fetchone()
    return below + 1, upto


def _rank_near(con, values_sql, value, target, slack):
    lo, hi = _rank_span(con, values_sql, value)
    return hi >= lo and lo <= target + slack and hi >= target - slack


@pytest.mark.parametrize("folder", FOLDERS)
def test_monthly_active_accounts_within_5_percent(spark, folder):
    base = data_root() / folder
    got = {r.transaction_month: r.active_accounts
           for r in approx.approx_monthly_active_accounts(spark, str(base)).collect()}
    exact = dict(duck(base).execute(
        "SELECT strftime(date, '%Y-%m'), count(DISTINCT account_id) FROM trans "
        "WHERE account_id IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_balance_tertile_cuts_ranks(spark, folder):
    base = data_root() / folder
    con = duck(base)
    (row,) = approx.approx_balance_tertile_cuts(spark, str(base)).collect()
    values = with_ledger("SELECT balance AS v FROM ledger WHERE balance IS NOT NULL")
    n = con.execute(f"SELECT count(*) FROM ({values})").fetchone()[0]
    assert row.n_balances == n
    assert _rank_near(con, values, row.cut_low, math.ceil(n / 3), 0.01 * n)
    assert _rank_near(con, values, row.cut_high, math.ceil(2 * n / 3), 0.01 * n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_accounts_bounds(spark, folder):
    base = data_root() / folder
    con = duck(base)
    got = {r.account_id: r.est_rows for r in approx.approx_heavy_accounts(spark, str(base)).collect()}
    n = con.execute(with_ledger("SELECT count(*) FROM ledger")).fetchone()[0]
    exact = dict(con.execute(with_ledger(
        "SELECT account_id, count(*) FROM ledger WHERE account_id IS NOT NULL GROUP BY 1")).fetchall())
    assert {a for a, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact.get(a, 0) >= 0.009 * n for a in got)
    assert all(abs(est - exact[a]) <= 0.001 * n for a, est in got.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_amount_quantiles_by_group_ranks(spark, folder):
    base = data_root() / folder
    con = duck(base)
    rows = approx.approx_amount_quantiles_by_group(spark, str(base)).collect()
    grouped = with_ledger(f"SELECT {GROUP_CASE} AS g, amount FROM ledger WHERE amount IS NOT NULL")
    exact = dict(con.execute(f"SELECT g, count(*) FROM ({grouped}) GROUP BY g").fetchall())
    assert {r.transaction_group: r.n for r in rows} == exact
    for r in rows:
        values = f"SELECT amount AS v FROM ({grouped}) WHERE g = '{r.transaction_group}'"
        assert _rank_near(con, values, r.median_amount, math.ceil(0.5 * r.n), 0.01 * r.n)
        assert _rank_near(con, values, r.p90_amount, math.ceil(0.9 * r.n), 0.01 * r.n)
