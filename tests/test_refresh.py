"""The stored account summary against one computed anew, over a made-up feed full of corrections."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from ledgerlens.functions.shape import conform
from ledgerlens.operators.ledger import current_ledger
from ledgerlens.plans.refresh import AccountSummary, refresh_summary
from ledgerlens.plans.spending import ACCOUNT_SUMMARY_COLUMNS, account_totals
from ledgerlens.sources.storage import fresh_path
from ledgerlens.sources.tables import TRANS


def _feed(seed: int) -> list[tuple]:
    rnd, rows = random.Random(seed), []
    for _ in range(260):
        arrived = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=rnd.randrange(24 * 150))
        money = lambda low: rnd.choice([None, *(Decimal(rnd.randrange(low, 900)) / 4 for _ in range(9))])
        rows.append((rnd.randrange(110), rnd.choice([None, 1, 1, 1, 2, 3, 4, 5]), arrived.date(), rnd.choice(["PRIJEM", " vydaj", "VYBER"]),
                     None, money(0), money(-300), None, None, None, None, arrived))
    return list({(r[0], r[-1]): r for r in rows}.values())


def test_summary_stays_equal_to_a_rebuild(spark):
    rows = _feed(3)
    path = fresh_path(spark, "refresh-test")
    reports = []
    for until in (dt.date(2024, 1, 20), dt.date(2024, 3, 9), dt.date(2024, 3, 9), dt.date(2024, 5, 2), dt.date(2024, 6, 30)):
        arrived = [r for r in rows if r[-1].date() <= until]
        trans = spark.createDataFrame(arrived + arrived[::7], TRANS)  # with some copies
        reports.append(sorted(map(tuple, refresh_summary(trans, path, kept=1).collect())))
        anew = conform(account_totals(current_ledger(trans)), ACCOUNT_SUMMARY_COLUMNS)
        assert sorted(map(str, AccountSummary(spark, path).read().collect())) == sorted(map(str, anew.collect()))
    assert reports[1] == reports[2]  # the same arrivals once more
    at_once = refresh_summary(spark.createDataFrame(rows, TRANS), fresh_path(spark, "refresh-test"), kept=2)
    assert sorted(map(tuple, at_once.collect())) == reports[-1]


def test_an_empty_feed_gives_an_empty_report(spark):
    assert refresh_summary(spark.createDataFrame([], TRANS), fresh_path(spark, "refresh-test")).count() == 0
