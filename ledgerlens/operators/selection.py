"""Equal-count tiles found by selection: only the keys at the cuts are looked for.

``ntile(3) OVER (ORDER BY ...)`` needs two facts about a table, the keys of the last row of the first and of the
second tile. Any row's tile then follows from comparing its key with them, without moving the row.

1. One aggregation draws a uniform sample: rows are dealt to a fixed number of buckets by a hash, and each bucket
   keeps the row with its smallest hash.
2. The sample brackets each cut between two keys, a few percent of the rows apart. If that is still many rows, the
   next aggregation samples those within the bracket, which narrows it again.
3. The last aggregation counts all rows and those below each bracket, and takes the key at the cut's position from
   the few rows within.

All orders asked for share these passes. A bracket that misses its cut, which the counts show, is moved and looked at
again, so the result is exact whatever the sample. The passes read the input again instead of keeping a copy of it:
store an input that is small but costly to compute.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.tiling import exact_ntile

SAMPLED = 1 << 12  # rows in a sample
READ = 100_000  # rows between a bracket's ends that one task sorts
ROUNDS = 20  # aggregations after which an order is taken for one that does not tell rows apart
DEVIATIONS = 4  # standard deviations of a sampled rank that a bracket reaches to each side


def _literal(value) -> str:
    if value is None:
        return "NULL"
    return f"{value:f}BD" if isinstance(value, Decimal) else f"{value!r}D" if isinstance(value, float) else f"{value}L"


@dataclass(frozen=True)
class By:
    """A column to order by, nulls first when ascending and last when descending, unless told otherwise."""

    name: str
    descending: bool = False
    nulls_last: bool | None = None

    def fields(self) -> list[str]:
        """SQL for columns that sort ascending, nulls first, as this one should."""
        value = f"-`{self.name}`" if self.descending else f"`{self.name}`"
        return [f"`{self.name}` IS NULL", value] if self._last() else [value]

    def after(self, value, otherwise: str) -> str:
        """SQL for whether a row comes after one with ``value``; of two with the same value, ``otherwise`` decides."""
        column, given = f"`{self.name}`", _literal(value)
        if value is None:
            later = "false" if self._last() else f"{column} IS NOT NULL"
        else:
            later = f"coalesce({column} {'<' if self.descending else '>'} {given}, {self._last()})"
        return f"({later} OR ({column} <=> {given} AND {otherwise}))"

    def place(self, value) -> tuple:
        """What Python sorts by in the same way."""
        return ((value is None) == self._last(), 0 if value is None else -value if self.descending else value)

    def sort_order(self) -> Column:
        column = F.col(self.name)
        if self.descending:
            return column.desc_nulls_last() if self._last() else column.desc_nulls_first()
        return column.asc_nulls_last() if self._last() else column.asc_nulls_first()

    def _last(self) -> bool:
        return self.descending if self.nulls_last is None else self.nulls_last


@dataclass
class _Cut:
    """The key between tiles ``tile`` and ``tile + 1`` of an order: above ``low``, and not above ``high``."""

    order: list[By]
    tile: int
    low: tuple | None = None
    high: tuple | None = None
    expected: float = math.inf  # rows between them
    key: tuple | None = None
    unclear: bool = False  # equal keys lie on both sides

    def above(self, key: tuple | None) -> str:
        """SQL for whether a row's key is greater than ``key``; every key is greater than None."""
        if key is None:
            return "true"
        result = "false"
        for by, value in zip(reversed(self.order), reversed(key)):
            result = by.after(value, result)
        return result

    def zone(self) -> str:
        """SQL for where a row lies: 0 below the bracket, 1 inside and 2 above it."""
        over = "false" if self.high is None else self.above(self.high)
        return f"CASE WHEN {over} THEN 2 WHEN {self.above(self.low)} THEN 1 ELSE 0 END"

    def position(self, n: int, k: int) -> int:
        return self.tile * (n // k) + min(self.tile, n % k)

    def narrow(self, sample: list[tuple], place: int, rows: int) -> None:
        """Bring the ends together around the ``place``-th of ``rows`` rows inside, of which ``sample`` is a sample."""
        if place <= 0:
            self.low, self.high, self.expected = None, self.low, math.inf
        elif place > rows:
            self.low, self.high, self.expected = self.high, None, math.inf
        else:
            keys = sorted(sample, key=lambda key: [by.place(v) for by, v in zip(self.order, key)])
            share = place / rows
            reach = DEVIATIONS * math.sqrt(len(keys) * share * (1 - share)) + 2
            first, last = math.floor(share * len(keys) - reach), math.ceil(share * len(keys) + reach)
            ends = self.low, self.high
            self.high = keys[last] if last < len(keys) else self.high
            # Equal keys stay inside together.
            self.low = next((key for key in reversed(keys[:max(0, first + 1)]) if key != self.high), self.low)
            self.expected = rows * min(1.0, 2 * (reach + 1) / len(keys))
            if ends == (self.low, self.high) and rows > READ:
                self.unclear = True


def _zone_counts(cuts: list[_Cut]) -> list[Column]:
    return [F.expr(f"count_if(_zone{at} = {zone}) AS {name}{at}")
            for at in range(len(cuts)) for zone, name in enumerate(("below", "in"))]


def _narrow(rows: DataFrame, cuts: list[_Cut], k: int) -> int:
    """Sample the rows inside each cut's bracket, narrow it, and return the number of all rows."""
    hashed = F.xxhash64(*rows.columns)
    zoned = rows.select("*", hashed.alias("_hash"), *(F.expr(cut.zone()).alias(f"_zone{at}") for at, cut in enumerate(cuts)))
    wanted = [F.count(F.lit(1)).alias("_rows"), *_zone_counts(cuts)]
    # Cuts whose brackets are still open on both sides share one sample.
    samples = {at: at if cut.low or cut.high else "" for at, cut in enumerate(cuts)}
    for sample in set(samples.values()):
        within = F.col("_hash") if sample == "" else F.when(F.col(f"_zone{sample}") == 1, F.col("_hash"))
        wanted += [F.min_by(c, within).alias(f"key{sample}_{c}") for c in (
            rows.columns if sample == "" else [by.name for by in cuts[sample].order])]
    drawn = zoned.groupBy(F.col("_hash").bitwiseAND(F.lit(SAMPLED - 1)).alias("_bucket")).agg(*wanted).collect()
    n = sum(r["_rows"] for r in drawn)
    for at, cut in enumerate(cuts if n else ()):
        below, inside = (sum(r[f"{part}{at}"] for r in drawn) for part in ("below", "in"))
        sample = [tuple(r[f"key{samples[at]}_{by.name}"] for by in cut.order) for r in drawn if r[f"in{at}"]]
        cut.narrow(sample, cut.position(n, k) - below, inside)
    return n


def _take(rows: DataFrame, cuts: list[_Cut], k: int) -> None:
    """Read the keys at the cuts from inside their brackets."""
    zoned = rows.select("*", *(F.expr(cut.zone()).alias(f"_zone{at}") for at, cut in enumerate(cuts)))
    wanted = [F.count(F.lit(1)).alias("_rows"), *_zone_counts(cuts)]
    places = []
    for at, cut in enumerate(cuts):
        key = ", ".join([field for by in cut.order for field in by.fields()] + [f"`{by.name}`" for by in cut.order])
        wanted.append(F.expr(f"sort_array(collect_list(CASE WHEN _zone{at} = 1 THEN struct({key}) END)) AS keys{at}"))
        place = f"CAST({cut.tile} * (_rows DIV {k}) + least({cut.tile}, _rows % {k}) - below{at} AS INT)"
        places += [f"below{at}", f"in{at}", *(f"CASE WHEN {place} > 0 THEN get(keys{at}, {place} - {back}) END AS {name}{at}"
                                              for back, name in ((1, "key"), (0, "next")))]
    found = zoned.agg(*wanted).selectExpr("_rows", *places).first()
    for at, cut in enumerate(cuts):
        key = found[f"key{at}"]
        if key is None:
            cut.narrow([], cut.position(found["_rows"], k) - found[f"below{at}"], found[f"in{at}"])
        else:
            cut.key = tuple(key)[-len(cut.order):]
            cut.unclear = key == found[f"next{at}"]


def with_tiles(df: DataFrame, k: int, orders: dict[str, list[By]], like: DataFrame | None = None) -> DataFrame:
    """Add a column per entry of ``orders``: the row's tile (1..k) under ``NTILE(k) OVER (ORDER BY ...)``.

    The columns to order by are numbers, and together should tell all rows apart. Where equal keys lie on both sides
    of a cut, the rows are numbered by sorting instead. ``like`` may give rows that are about as many and distributed
    about alike, but cheaper to compute; the first sample is taken from them.
    """
    names = list(dict.fromkeys(by.name for order in orders.values() for by in order))
    rows = df.select(*names)
    cuts = {name: [_Cut(order, tile) for tile in range(1, k)] for name, order in orders.items()}
    left = [cut for own in cuts.values() for cut in own]
    _narrow(rows if like is None else like.select(*names), left, k)
    for _ in range(ROUNDS):
        left = [cut for cut in left if cut.key is None and not cut.unclear]
        if left and all(cut.expected <= READ for cut in left):
            _take(rows, left, k)
        elif not left or not _narrow(rows, left, k):
            break
    else:
        for cut in left:
            cut.unclear = cut.key is None
    tiles = {name: F.expr(" + ".join(["1", *(f"CAST({cut.above(cut.key)} AS INT)" for cut in own if cut.key)]))
             for name, own in cuts.items() if not any(cut.unclear for cut in own)}
    out = df.withColumns(tiles)
    for name in orders.keys() - tiles.keys():
        out = exact_ntile(out, k, [by.sort_order() for by in orders[name]], name)
    return out
