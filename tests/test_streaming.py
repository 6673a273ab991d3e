"""Stream jobs over a small feed built here, stopped and resumed part-way.

The feed rows are made up for the test: copies, corrections arriving weeks
later, postings arriving long after their date, NULL accounts and amounts,
and mixed-case codes with stray blanks.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerlens.sources.storage import fresh_path
from ledgerlens.sources.tables import TRANS
from ledgerlens.streaming import jobs

TYPES = ["PRIJEM", " prijem", "VYDAJ", "vyber ", "VYBER", "OTHER", None]


def _feed_rows(n=300, seed=5):
    rnd = random.Random(seed)
    base = dt.datetime(2022, 1, 1)
    rows = []
    for i in range(n):
        day = dt.date(2022, 1, 1) + dt.timedelta(days=rnd.randint(0, 200))
        late = 400 if rnd.random() < 0.05 else 1
        loaded = dt.datetime.combine(day, dt.time(6)) + dt.timedelta(days=late, seconds=i)
        account = None if rnd.random() < 0.03 else (1 if rnd.random() < 0.4 else rnd.randint(2, 12))
        amount = None if rnd.random() < 0.03 else Decimal(rnd.randint(0, 200000)) / 1
        balance = Decimal(rnd.randint(-3000, 50000))
        rows.append([i, account, day, rnd.choice(TYPES), "VKLAD", amount, balance, None, None, None,
                     None, loaded])
    extra = []
    for r in rnd.sample(rows, 30):
        extra.append(list(r))  # exact copy
    for r in rnd.sample(rows, 30):
        c = list(r)
        c[5] = Decimal(rnd.randint(0, 200000))
        c[6] = Decimal(rnd.randint(-3000, 50000))
        c[11] = r[11] + dt.timedelta(days=rnd.randint(1, 60))  # correction
        extra.append(c)
    all_rows = rows + extra
    assert base < min(r[11] for r in all_rows)
    return sorted((tuple(r) for r in all_rows), key=lambda r: r[11])


def _write_feed(spark, rows, path, files=6):
    step = -(-len(rows) // files)
    for i in range(0, len(rows), step):
        spark.createDataFrame(rows[i:i + step], TRANS).coalesce(1).write.mode("append").parquet(path)


def _ledger(rows):
    best = {}
    for r in rows:
        if r[0] not in best or r[11] > best[r[0]][11]:
            best[r[0]] = r
    return list(best.values())


def _code(t):
    return t.strip().upper() if t is not None else None


def _daily(rows):
    out = defaultdict(lambda: [0, Decimal(0), Decimal(0)])
    for r in _ledger(rows):
        if r[1] is None:
            continue
        cell = out[(r[1], r[2])]
        cell[0] += 1
        if r[5] is not None and _code(r[3]) == "PRIJEM":
            cell[1] += r[5]
        if r[5] is not None and _code(r[3]) in ("VYDAJ", "VYBER"):
            cell[2] += r[5]
    return out


@pytest.fixture(scope="module")
def rows():
    return _feed_rows()


def _resumed(spark, rows, run, **kw):
    """Run over the first half of the feed, stop, add the rest and resume."""
    feed, state = fresh_path(spark, "feed-test"), fresh_path(spark, "state-test")
    half = len(rows) // 2
    _write_feed(spark, rows[:half], feed, files=3)
    run(spark, feed, state, files_per_trigger=1, **kw)
    _write_feed(spark, rows[half:], feed, files=3)
    return run(spark, feed, state, files_per_trigger=1, **kw)


def test_ledger_ingest_resumes(spark, rows):
    got = _resumed(spark, rows, jobs.run_ledger_ingest)
    assert sorted(tuple(r) for r in got.collect()) == sorted(_ledger(rows))


def test_daily_activity_resumes(spark, rows):
    got = _resumed(spark, rows, jobs.run_daily_account_activity)
    want = {k: (v[0], v[1] - v[2]) for k, v in _daily(rows).items()}
    assert {(r.account_id, r.date): (r.postings, r.net_amount) for r in got.collect()} == want


def test_monthly_flows_resumes(spark, rows):
    got = _resumed(spark, rows, jobs.run_monthly_flows)
    want = defaultdict(lambda: [0, Decimal(0), Decimal(0)])
    for (account, day), (n, dep, wd) in _daily(rows).items():
        cell = want[(account, day.strftime("%Y-%m"))]
        cell[0] += n
        cell[1] += dep
        cell[2] += wd
    got_map = {(r.account_id, r.transaction_month): [r.postings, r.deposits, r.withdrawals]
               for r in got.collect()}
    assert got_map == dict(want)


def test_activity_sessions(spark, rows):
    got = _resumed(spark, rows, jobs.run_activity_sessions)
    days = defaultdict(dict)
    for (account, day), (n, _, _) in _daily(rows).items():
        days[account][day] = n
    want = set()
    for account, by_day in days.items():
        ordered = sorted(by_day)
        start, prev, count = ordered[0], ordered[0], 0
        for d in ordered:
            if (d - prev).days > 30:
                want.add((account, start, prev, count))
                start, count = d, 0
            count += by_day[d]
            prev = d
        want.add((account, start, prev, count))
    assert {tuple(r) for r in got.collect()} == want


def test_sessions_bring_an_account_together_once(spark, rows, capsys):
    feed, state = fresh_path(spark, "feed-test"), fresh_path(spark, "state-test")
    _write_feed(spark, rows[:60], feed, files=1)
    jobs.run_activity_sessions(spark, feed, state).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(account_id") == 1


def test_overdraft_alerts_once(spark, rows):
    got = _resumed(spark, rows, jobs.run_overdraft_alerts)
    first = {}
    for r in sorted(rows, key=lambda r: (r[11], r[0])):
        if r[1] is not None and r[6] < 0 and r[1] not in first:
            first[r[1]] = (r[1], r[0], r[2], r[6], r[11])
    assert sorted(tuple(r) for r in got.collect()) == sorted(first.values())


def test_large_transaction_alerts_once(spark, rows):
    got = _resumed(spark, rows, jobs.run_large_transaction_alerts)
    first = {}
    for r in sorted(rows, key=lambda r: r[11]):
        if r[5] is not None and r[5] >= 100000 and r[0] not in first:
            first[r[0]] = (r[0], r[1], r[2], r[5], r[11])
    assert sorted(tuple(r) for r in got.collect()) == sorted(first.values())


def test_replayed_flow_batch_counts_once(spark, rows):
    state = fresh_path(spark, "replay-test")
    batch = spark.createDataFrame(rows[:80], TRANS)
    for _ in range(2):
        jobs.flow_batch(batch, 0, state, jobs.daily_grain())
    got = jobs.current_flows(spark, state, ["account_id", "date"])
    want = {k: v[0] for k, v in _daily(rows[:80]).items()}
    assert {(r.account_id, r.date): r.postings for r in got.collect()} == want


def test_flow_batch_survives_a_stop_between_its_writes(spark, rows, monkeypatch):
    state = fresh_path(spark, "stop-test")
    first = spark.createDataFrame(rows[:80], TRANS)
    second = spark.createDataFrame(rows[80:160], TRANS)
    jobs.flow_batch(first, 0, state, jobs.daily_grain())

    def stop(*args):
        raise RuntimeError("stopped")

    # Stop before either write, before the new version becomes visible, and then after both.
    for owner, write in ((jobs, "write_batch"), (jobs.KeyedTable, "merge"), (jobs.KeyedTable, "_publish")):
        with monkeypatch.context() as patched, pytest.raises(RuntimeError):
            patched.setattr(owner, write, stop)
            jobs.flow_batch(second, 1, state, jobs.daily_grain())
    for _ in range(2):
        jobs.flow_batch(second, 1, state, jobs.daily_grain())
    got = jobs.current_flows(spark, state, ["account_id", "date"])
    want = {k: v[0] for k, v in _daily(rows[:160]).items()}
    assert {(r.account_id, r.date): r.postings for r in got.collect()} == want


def test_alerts_do_not_depend_on_the_order_of_files(spark, rows):
    feed, state = fresh_path(spark, "feed-test"), fresh_path(spark, "state-test")
    shuffled = random.Random(3).sample(rows, len(rows))
    _write_feed(spark, shuffled, feed, files=9)
    got = jobs.run_overdraft_alerts(spark, feed, state, files_per_trigger=2)
    first = {}
    for r in sorted(rows, key=lambda r: (r[11], r[0])):
        if r[1] is not None and r[6] < 0 and r[1] not in first:
            first[r[1]] = (r[1], r[0], r[2], r[6], r[11])
    assert sorted(tuple(r) for r in got.collect()) == sorted(first.values())


def test_quiet_feed_raises_no_alert(spark, rows):
    feed, state = fresh_path(spark, "feed-test"), fresh_path(spark, "state-test")
    _write_feed(spark, [r for r in rows if r[5] is not None and r[5] < 1000][:20], feed, files=3)
    assert jobs.run_large_transaction_alerts(spark, feed, state, files_per_trigger=1).count() == 0
