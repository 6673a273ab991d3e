"""Prefix tree and repair of made-up conversations, against brute force."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import defaultdict

import pytest

from ledgerlens.llm import prefix_tree, turn_repair

TURNS = "conv_id long, turn long, role string, text string"


def _conversations(rnd: random.Random, n: int) -> dict[int, list[tuple[str, str]]]:
    """Made-up conversations that often start alike, a third of them equal."""
    some = lambda: [(rnd.choice("ua"), rnd.choice(["x", "yé", ""])) for _ in range(rnd.randint(0, 6))]
    common = [("u", "hi"), ("a", "hello"), ("u", "x")]
    return {k: common if k % 3 == 0 else common[:rnd.randint(0, 3)] + some() for k in rnd.sample(range(10 * n), n)}


def _tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for k, turns in conversations.items():
        ends[tuple(turns)].append(k)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(k)
    out = set()
    for node, own in members.items():
        below = [m for m in members if m[:len(node)] == node]
        children = lambda m: [c for c in members if len(c) == len(m) + 1 and c[:-1] == m]
        out.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children(node)),
                 sum(not children(m) for m in below),
                 sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m),
                 hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()))
    return out


@pytest.mark.parametrize("shards", (1, 7))
def test_prefix_tree(spark, shards):
    conversations = _conversations(random.Random(shards), 150)
    rows = [(k, i or None, r, t or None) for k, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "u", "x")], TURNS).repartition(5)
    ids = spark.createDataFrame([(k,) for k in conversations] * 2, "conv_id long")
    got = prefix_tree.prefix_tree(turns, ids, shards).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == _tree(conversations)


def test_prefix_tree_of_nothing(spark):
    assert prefix_tree.prefix_tree(spark.createDataFrame([], TURNS)).count() == 0


def test_queue_larger_than_memory():
    rnd = random.Random(1)
    queue, waiting = prefix_tree.MessageQueue(in_memory=5), defaultdict(list)
    for address in range(300):
        assert sorted(queue.take((address,))) == sorted(waiting.pop(address, []))
        for _ in range(rnd.randint(0, 4)):
            to, value = rnd.randint(address + 1, address + 40), rnd.random()
            queue.push((to, value))
            waiting[to].append((value,))
    assert queue.runs


def _brute_repair(roles: str, usable: list[bool], extra: list[int]) -> tuple[int, str]:
    """Try every string of edits, shortest targets first, without a table or bounds."""
    best = (3 * len(roles), "D" * len(roles))

    def go(k: int, made: str, cost: int, edits: str) -> None:
        nonlocal best
        if cost > best[0]:
            return
        if k == len(roles) and re.fullmatch("(s?(ua)+)?", made):
            best = min(best, (cost, edits))
        follows = lambda role: role == {"": "u", "s": "u", "u": "a", "a": "u"}[made[-1:]] or (role == "s" and not made)
        if k < len(roles):
            go(k + 1, made, cost + 3, edits + "D")
            if usable[k]:
                if follows(roles[k]):
                    go(k + 1, made + roles[k], cost + extra[k], edits + "K")
                for role in filter(follows, "ua"):
                    go(k + 1, made + role, cost + extra[k] + 2, edits + "R")
        for role in filter(follows, "ua"):
            go(k, made + role, cost + 2, edits + "I")

    go(0, "", 0, "")
    return best


def test_cheapest_repair():
    rnd = random.Random(7)
    for _ in range(1500):
        n = rnd.randint(0, 7)
        roles = "".join(rnd.choice("suau?") for _ in range(n))
        usable = [rnd.random() < 0.8 for _ in range(n)]
        extra = [rnd.randint(0, 1) for _ in range(n)]
        assert turn_repair.cheapest_repair(list(roles), usable, extra) == _brute_repair(roles, usable, extra), (roles, usable, extra)


def test_repair(spark):
    # Made-up turns: a doubled one, one that breaks off, a blank one and a gap.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi"), (1, 1, "user", "Hi"), (1, 4, "assistant", " "),
            (1, 5, "assistant", "Yes? "), (2, None, None, None), (None, 1, "user", "x")]
    ids = spark.createDataFrame([(1,), (3,), (3,)], "conv_id long")
    got = {r.conv_id: r for r in turn_repair.repair_conversations(spark.createDataFrame(rows, TURNS), ids).collect()}
    assert set(got) == {1, 2, 3}
    assert tuple(got[1])[1:8] == (2, 1, 1, 1, 2, 7, "KKDDK")
    assert [tuple(t) for t in got[1].repaired] == [("system", "Be kind."), ("user", "Hi"), ("assistant", "Yes? ")]
    assert tuple(got[2])[1:] == (0, 1, 0, 0, 0, 3, "D", []) and tuple(got[3])[1:] == (0, 0, 0, 0, 0, 0, "", [])


def test_long_conversation():
    start = time.time()
    turns = [{"turn": k, "role": "user" if k % 2 == 0 or k % 40 == 1 else "assistant", "text": f"{k}."} for k in range(2000)]
    assert turn_repair.repair(1, turns)["cost"] == 100
    assert time.time() - start < 20
