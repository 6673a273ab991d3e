"""Operators against brute-force answers on small rows built here.

The rows include the awkward cases: a hot key holding most rows, ties,
NULL sort keys, copies, and keys with no partner rows.
"""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.operators.joins import keep_unmatched, lookup
from ledgerlens.operators.components import connected_components
from ledgerlens.operators.keyed import CHANGE, KeyedTable
from ledgerlens.operators.merge import file_system
from ledgerlens.operators.sequence import with_previous, with_running_sum
from ledgerlens.operators.tiling import exact_ntile, tile_of, with_global_position
from ledgerlens.plans.households import component_labels
from ledgerlens.sources.storage import fresh_path
from ledgerlens.streaming.jobs import first_per_key


def _postings(spark, n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        account = 1 if rnd.random() < 0.6 else rnd.randint(2, 9)  # account 1 is the hot key
        day = dt.date(2020, 1, 1) + dt.timedelta(days=rnd.randint(0, 40))
        amount = None if rnd.random() < 0.05 else rnd.randint(-500, 500)
        rows.append((i, account, day, amount))
    return spark.createDataFrame(rows, "trans_id long, account_id long, date date, amount int")



def test_exact_ntile_equals_single_task_ntile(spark):
    df = _postings(spark).withColumn("amount_or_null", F.col("amount"))
    order = [F.col("amount_or_null").asc_nulls_first(), F.col("trans_id").asc()]
    mine = exact_ntile(df, 3, order, "tile", buckets=5).select("trans_id", "tile")
    plain = df.withColumn("tile", F.ntile(3).over(Window.orderBy(*order))).select("trans_id", "tile")
    assert sorted(mine.collect()) == sorted(plain.collect())


def test_global_position_is_a_permutation(spark):
    df = _postings(spark, n=123)
    pos = with_global_position(df, [F.col("date"), F.col("trans_id")], total="n", buckets=4)
    got = pos.select("trans_id", "position", "n").collect()
    assert sorted(r.position for r in got) == list(range(1, 124))
    assert {r.n for r in got} == {123}
    ordered = sorted(df.collect(), key=lambda r: (r.date, r.trans_id))
    want = {r.trans_id: i + 1 for i, r in enumerate(ordered)}
    assert {r.trans_id: r.position for r in got} == want


def test_tile_of_on_edges(spark):
    df = spark.range(1, 11).select(F.col("id").alias("i"), F.lit(10).alias("n"))
    got = [r.t for r in df.select(tile_of("i", "n", 3).alias("t")).orderBy("i").collect()]
    assert got == [1, 1, 1, 1, 2, 2, 2, 3, 3, 3]


def test_with_previous_equals_account_window(spark):
    df = _postings(spark)
    mine = with_previous(df, ["amount", "date"], n=2).select(
        "trans_id", "prev1_amount", "prev2_amount", "prev1_date", "prev_rows")
    w = Window.partitionBy("account_id").orderBy("date", "trans_id")
    plain = df.select("trans_id", F.lag("amount", 1).over(w).alias("prev1_amount"),
                      F.lag("amount", 2).over(w).alias("prev2_amount"),
                      F.lag("date", 1).over(w).alias("prev1_date"),
                      F.least(F.lit(2), F.row_number().over(w) - 1).alias("prev_rows"))
    assert sorted(mine.collect()) == sorted(plain.collect())


def test_running_sum_equals_account_window(spark):
    df = _postings(spark).fillna({"amount": 0})
    mine = with_running_sum(df, "amount", "running").select("trans_id", "running")
    w = (Window.partitionBy("account_id").orderBy("date", "trans_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    plain = df.select("trans_id", F.sum("amount").over(w).alias("running"))
    assert sorted(mine.collect()) == sorted(plain.collect())


def test_keep_unmatched_equals_left_join(spark):
    keys = spark.createDataFrame([(k, f"k{k}") for k in range(0, 12)], "account_id long, name string")
    rows = _postings(spark).select("account_id", "trans_id")
    rows = rows.unionByName(spark.createDataFrame([(None, 999)], "account_id long, trans_id long"))
    mine = keep_unmatched(keys, rows, "account_id", "trans_id").select("account_id", "name", "trans_id")
    plain = keys.join(rows, "account_id", "left").select("account_id", "name", "trans_id")
    assert sorted(mine.collect(), key=str) == sorted(plain.collect(), key=str)


def test_lookup_spreads_a_hot_key(spark):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = _postings(spark, n=4000).select("account_id", "trans_id")
        names = spark.createDataFrame([(k, f"k{k}") for k in range(1, 9)], "account_id long, name string")
        joined = lookup(rows, names, "account_id", "trans_id", how="left")
        tasks = joined.groupBy(F.spark_partition_id()).count().collect()
        plain = rows.join(names, "account_id", "left").collect()
        assert sorted(joined.select("account_id", "trans_id", "name").collect(), key=str) == sorted(plain, key=str)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    # Account 1 has 60 % of the rows; no task gets a third of them.
    assert max(r["count"] for r in tasks) < 4000 / 3


def _feed(spark, rows):
    schema = "trans_id long, amount int, loaded_at timestamp"
    return spark.createDataFrame(rows, schema)


def _newest(rows):
    best = {}
    for r in rows:
        if r[0] not in best or r[2] > best[r[0]][2]:
            best[r[0]] = r
    return sorted(best.values())


def test_merge_is_order_free_and_idempotent(spark):
    t0 = dt.datetime(2021, 1, 1)
    rnd = random.Random(3)
    hours = rnd.sample(range(1000), 60)  # distinct arrival times: copies are the only ties
    rows = []
    for i in range(60):
        key = rnd.randint(1, 20)
        rows.append((key, rnd.randint(0, 9), t0 + dt.timedelta(hours=hours[i])))
    rows += rows[:10]  # exact copies
    want = _newest(rows)
    for split in (1, 3, 7):
        table = fresh_path(spark, "merge-test")
        shuffled = rows[:]
        rnd.shuffle(shuffled)
        chunks = [shuffled[i::split] for i in range(split)]
        ledger = KeyedTable(spark, table, _feed(spark, rows).schema, "trans_id", [F.col("loaded_at").desc()], keys_in_a_part=6)
        for label, chunk in [*enumerate(chunks), (split - 1, chunks[-1]), (split, chunks[0])]:  # two chunks applied twice
            ledger.merge(_feed(spark, chunk), label)
        assert sorted(map(tuple, ledger.read().collect())) == want


def test_keyed_table_reads_and_writes_only_the_parts_of_a_batch(spark):
    t0 = dt.datetime(2021, 1, 1)
    later = lambda days: t0 + dt.timedelta(days=days)
    path = fresh_path(spark, "keyed-test")
    table = KeyedTable(spark, path, _feed(spark, [(1, 1, t0)]).schema, "trans_id", [F.col("loaded_at").desc()], keys_in_a_part=10)
    table.merge(_feed(spark, [(k, 0, t0) for k in range(40)]), "first")
    before, old = table._parts(), table.read()
    table.merge(_feed(spark, [(12, 5, later(1)), (13, 9, later(-1)), (41, 1, t0)]), "second")
    after = table._parts()
    assert {part for part in after if after[part] != before.get(part)} == {"1", "4"}
    # A reader from before the batch still has its version.
    assert old.count() == 40 and {r.amount for r in old.collect()} == {0}
    changed = {r.trans_id: r.amount for r in table.read().collect() if r.amount}
    assert changed == {12: 5, 41: 1} and table.read().count() == 41
    assert {r.trans_id for r in table.touched(_feed(spark, [(12, 0, t0)]), "second").collect()} == set(range(10, 20))
    table.merge(_feed(spark, []), "third")
    assert table.read().count() == 41


def test_new_postings_leave_those_of_distant_keys_as_stored(spark):
    t0 = dt.datetime(2021, 1, 1)
    table = KeyedTable(spark, fresh_path(spark, "keyed-test"), _feed(spark, [(1, 1, t0)]).schema, "trans_id", [F.col("loaded_at").desc()])
    table.merge(_feed(spark, [(k, 0, t0) for k in range(0, 4_000_000, 500_000)]), "first")
    assert table.touched(_feed(spark, [(3_500_001, 0, t0)]), "second").count() <= 2


def test_stored_table_keeps_the_width_of_its_parts(spark):
    t0 = dt.datetime(2021, 1, 1)
    schema, order, path = _feed(spark, [(1, 1, t0)]).schema, [F.col("loaded_at").desc()], fresh_path(spark, "keyed-test")
    first = KeyedTable(spark, path, schema, "trans_id", order, keys_in_a_part=1 << 22)
    first.merge(_feed(spark, [(1, 0, t0), (3_000_000, 0, t0)]), "first")
    KeyedTable(spark, path, schema, "trans_id", order).merge(_feed(spark, [(3_000_000, 5, t0 + dt.timedelta(days=1))]), "second")
    assert sorted((r.trans_id, r.amount) for r in first.read().collect()) == [(1, 0), (3_000_000, 5)]
    # A version file as it was before it told the width.
    old = json.dumps({"batch": "second", "parts": first._parts()})
    fs, file = file_system(spark, f"{path}/versions/{2:012d}.json")
    out = fs.create(file)
    out.write(bytearray(old.encode()))
    out.close()
    KeyedTable(spark, path, schema, "trans_id", order).merge(_feed(spark, [(3_000_000, 7, t0 + dt.timedelta(days=2))]), "third")
    assert sorted((r.trans_id, r.amount) for r in first.read().collect()) == [(1, 0), (3_000_000, 7)]


def test_keyed_table_tells_what_a_batch_changed(spark):
    t0 = dt.datetime(2021, 1, 1)
    later = lambda days: t0 + dt.timedelta(days=days)
    table = KeyedTable(spark, fresh_path(spark, "keyed-test"), _feed(spark, [(1, 1, t0)]).schema, "trans_id",
                       [F.col("loaded_at").desc()], keys_in_a_part=10, track_changes=True)
    table.merge(_feed(spark, [(k, 0, t0) for k in range(30)]), "first")
    # A correction sent twice, a copy, an outdated row and a new key.
    second = _feed(spark, [(12, 4, later(1)), (12, 5, later(2)), (12, 5, later(2)), (13, 0, t0), (14, 9, later(-1)), (31, 1, t0)])
    for _ in range(2):  # applied again, it changes the same
        table.merge(second, "second")
        assert sorted((r.trans_id, r.amount, r[CHANGE]) for r in table.changes("second").collect()) == [
            (12, 0, -1), (12, 5, 1), (31, 1, 1)]
        assert sorted((r.trans_id, r.amount) for r in table.read().collect()) == [
            (k, 5 if k == 12 else 0) for k in range(30)] + [(31, 1)]


def test_a_part_of_a_keyed_table_is_merged_by_several_tasks(spark):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k) for k in settings}
    t0 = dt.datetime(2021, 1, 1)
    rows = _feed(spark, [(k, 0, t0) for k in range(1600)] + [(None, 1, t0)])
    table = KeyedTable(spark, fresh_path(spark, "keyed-test"), rows.schema, "trans_id", [F.col("loaded_at").desc()], keys_in_a_part=1600)
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for batch in ("first", "second"):
            table.merge(rows, batch)
            assert set(table._parts()) == {"0", "-1"}
            tasks = table.read().groupBy(F.input_file_name()).count().collect()
            assert sum(r["count"] for r in tasks) == 1601 and max(r["count"] for r in tasks) < 1600 / 2
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_first_per_key_equals_row_number(spark):
    df = _postings(spark)
    order = [F.col("date"), F.col("trans_id")]
    mine = first_per_key(df, "account_id", order, ["account_id", "trans_id", "date", "amount"])
    w = Window.partitionBy("account_id").orderBy(*order)
    plain = (df.withColumn("r", F.row_number().over(w)).filter("r = 1")
             .select("account_id", "trans_id", "date", "amount"))
    assert sorted(mine.collect()) == sorted(plain.collect())


def test_component_labels_equal_union_find(spark):
    rnd = random.Random(11)
    edges = [(rnd.randint(1, 30), rnd.randint(100, 125)) for _ in range(40)]
    edges += [(31, 200), (32, 200), (32, 201), (33, 201), (33, 202), (34, 202)]  # a chain
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, a in edges:
        parent[find(("c", c))] = find(("a", a))
    members = defaultdict(list)
    for c, _ in edges:
        members[find(("c", c))].append(c)
    want = {c: min(members[find(("c", c))]) for c, _ in edges}
    df = spark.createDataFrame(edges, "client_id long, account_id long")
    clients, _ = component_labels(df)
    assert {r.client_id: r.label for r in clients.collect()} == want


def test_long_chain_takes_few_rounds(spark):
    nodes = list(range(1000))
    random.Random(2).shuffle(nodes)
    links = spark.createDataFrame(list(zip(nodes, nodes[1:])), "a long, b long")
    rounds = []
    found = connected_components(links, rounds)
    assert {(r.node, r.component) for r in found.collect()} == {(n, 0) for n in range(1000)}
    assert len(rounds) <= 12


def test_components_of_no_links(spark):
    assert connected_components(spark.createDataFrame([(1, 1), (2, None)], "a long, b long")).count() == 0


def test_account_thirds_of_very_busy_account(spark, monkeypatch):
    from ledgerlens.plans import segments

    counts = spark.createDataFrame([(1, 4_000_000_000, 5.0), (2, 3, 7.0), (3, 2, 9.0)],
                                   "account_id long, n long, latest_balance double")
    monkeypatch.setattr(segments, "account_activity", lambda ledger: counts)
    got = {r.account_id: (r.total_transactions, r.transaction_category) for r in segments.account_thirds(None).collect()}
    assert got == {1: (None, 1), 2: (9, 2), 3: (4, 3)}
