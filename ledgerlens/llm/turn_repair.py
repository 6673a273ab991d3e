"""Repair of conversations whose turns are damaged or out of order.

A training conversation may start with a system turn; then user and assistant take turns, the
user first and the assistant last. The cheapest way there is an alignment between the turns
and a string of that form (Wagner-Fischer). The form is fixed but not its length, so turns are
aligned with each length that can still win. Strings of all lengths end alike, which lets them
share one table of costs, filled from the end. A quick repair gives a first bound on the cost
(Ukkonen): cells further from the diagonal than that bound allows are never computed. Lengths
with the same cost are told apart by the edits that are traced back from them.

Edits: ``K`` keeps a turn (free), ``R`` gives it another role (2), ``D`` deletes it (3), and
``I`` inserts an empty turn (2). Blank and duplicate turns have to go. A turn that stays
although its text breaks off costs 1.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, OTHER_ROLE, INSERT, TRUNCATED = 3, 2, 2, 1
ROLES = {"u": "user", "a": "assistant"}
LEGAL = frozenset(("su", "ua", "au"))
_FAR = 1 << 40
_TOGETHER = 500  # conversations that a task holds as Python objects

_VISIBLE = re.compile(r"[^\x20\x09-\x0D]")
_UNFINISHED = re.compile(r"[^\x20\x09-\x0D.!?][\x20\x09-\x0D]*\Z")

_REPAIRED = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in (
    "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()),
    ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


class _Alignment:
    """Costs of turning the last turns into the last ``j`` roles of ``...uaua``."""

    def __init__(self, roles: list[str], usable: list[bool], extra: list[int]):
        self.roles, self.usable, self.extra, self.n = roles, usable, extra, len(roles)
        least = sum(extra[k] if usable[k] else DELETE for k in range(self.n))
        width = (self._quick_repair() - least) // min(DELETE - TRUNCATED, INSERT)
        left = 0  # usable turns from here on
        self.rows = [(0, INSERT * np.arange(width + 1))]  # from the end: first j, and costs from there on
        for k in reversed(range(self.n)):
            left += usable[k]
            first = max(0, left - width)
            j = np.arange(first, left + width + 1)
            cost = DELETE + self._at(j)
            if usable[k]:
                fits = np.where(j % 2 == 0, "u", "a") == roles[k]
                cost = np.minimum(cost, self._at(j - 1) + extra[k] + np.where(fits, 0, OTHER_ROLE))
            self.rows.append((first, np.minimum.accumulate(cost - INSERT * j) + INSERT * j))
        self.rows.reverse()

    def _at(self, j: np.ndarray) -> np.ndarray:
        first, costs = self.rows[-1]
        inside = (j >= first) & (j < first + len(costs))
        return np.where(inside, costs[np.clip(j - first, 0, len(costs) - 1)], _FAR)

    def _quick_repair(self) -> int:
        """Cost of one repair: unfit roles are replaced, and missing turns inserted."""
        cost, expected, started = 0, "u", False
        for role, usable, extra in zip(self.roles, self.usable, self.extra):
            if not usable:
                cost += DELETE
                continue
            cost += extra
            if role == "s" and not started:
                started = True
                continue
            started = True
            if role == expected or role not in ROLES:
                cost += 0 if role == expected else OTHER_ROLE
                expected = "a" if expected == "u" else "u"
            else:
                cost += INSERT  # the expected turn; the next one is expected again
        cost += INSERT * (expected == "a")
        only_system = not any(u and r != "s" for r, u in zip(self.roles, self.usable))
        return DELETE * self.n if only_system else min(cost, DELETE * self.n)

    def cost(self, k: int, j: int) -> int:
        first, costs = self.rows[k]
        return int(costs[j - first]) if first <= j < first + len(costs) else _FAR

    def edits(self, k: int, j: int) -> str:
        """The cheapest edits from turn ``k`` on, the least in ASCII order of equal ones."""
        out = []
        while k < self.n or j:
            cost = self.cost(k, j)
            if k < self.n and cost == DELETE + self.cost(k + 1, j):
                out.append("D")
                k += 1
            elif j and cost == INSERT + self.cost(k, j - 1):
                out.append("I")
                j -= 1
            else:
                out.append("K" if self.roles[k] == ("a" if j % 2 else "u") else "R")
                k, j = k + 1, j - 1
        return "".join(out)


def cheapest_repair(roles: list[str], usable: list[bool], extra: list[int]) -> tuple[int, str]:
    """Cost and edits for turns with these role initials.

    ``usable`` says which turns may stay, and ``extra`` what that costs.
    """
    table = _Alignment(roles, usable, extra)
    starts = [(DELETE * len(roles), "D" * len(roles), len(roles), 0)]  # no turn is left
    openings = [(0, "", 0)]  # edits up to the first user turn
    openings += [(DELETE * k + extra[k], "D" * k + "K", k + 1) for k in range(len(roles)) if roles[k] == "s" and usable[k]]
    for spent, edits, k in openings:
        first, costs = table.rows[k]
        starts += [(spent + int(c), edits, k, first + at) for at, c in enumerate(costs) if first + at and (first + at) % 2 == 0]
    best = min(s[0] for s in starts)
    return best, min(edits + table.edits(k, j) for cost, edits, k, j in starts if cost == best)


def _repaired(turns: list[tuple[str, str]], edits: str) -> list[dict[str, str]]:
    out: list[dict[str, str]] = []
    rest, next_role = iter(turns), "u"
    for edit in edits:
        role, text = next(rest) if edit != "I" else ("", "")
        if edit != "D":
            out.append({"role": role if edit == "K" else ROLES[next_role], "text": text})
            if edit != "K" or role[:1] != "s":
                next_role = "a" if next_role == "u" else "u"
    return out


def repair(conv_id: int, turns: list[dict]) -> dict:
    """Faults and cheapest repair of one conversation, whose turns are in order."""
    pairs = [(t["role"], t["text"]) for t in turns]
    numbers = {t["turn"] for t in turns} - {None}
    seen, faults = set(), []
    for pair in pairs:
        faults.append("blank" if not _VISIBLE.search(pair[1]) else "duplicate" if pair in seen
                      else "truncated" if _UNFINISHED.search(pair[1]) else None)
        seen.add(pair)
    initials = [role[:1] for role, _ in pairs]
    cost, edits = cheapest_repair(initials, [f not in ("blank", "duplicate") for f in faults],
                                  [TRUNCATED * (f == "truncated") for f in faults])
    return {"conv_id": conv_id, "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": edits, "repaired": _repaired(pairs, edits)}


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo in range(0, batch.num_rows, _TOGETHER):
            rows = batch.slice(lo, _TOGETHER).to_pylist()
            yield pa.RecordBatch.from_pylist([repair(r["conv_id"], r["turns"]) for r in rows], _REPAIRED)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and repair of each conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``; the number of ``gaps`` in the turn numbers; ``blank``, ``duplicate`` and
    ``truncated`` turns, each counted for its first fault; ``illegal`` neighbours by role; the ``cost`` and
    the edits (``audit``) of the cheapest repair; and the ``repaired`` turns (``role``, ``text``).

    Turns are ordered by number, nulls first, then by role and text. A null role or text is empty. Turns
    without ``conv_id`` are left out. ``conversations`` may name more, which have no turns: nothing is wrong
    with them. Repeated rows are duplicate turns. Other columns are ignored. A conversation becomes one
    training example, so it has to fit into a row; time grows with its length times the cost of its repair.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.select("conv_id", turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    return (rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
            .mapInArrow(_repairs, "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, "
                        "illegal bigint, cost bigint, audit string, repaired array<struct<role: string, text: string>>"))
