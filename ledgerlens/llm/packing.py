"""Packing documents into training sequences by bin completion with branch and bound.

How well documents pack depends only on how many there are of each length, and there
are at most ``capacity`` lengths. So Spark counts pieces by length, the packing is
planned on that histogram, and every piece finds its place from its length and its
number among the pieces of that length. Neither the plan's size nor the memory of any
task grows with the corpus.

The plan fills one sequence after the other around the largest piece left. Fillings of
the room beside it are enumerated, leaving out dominated ones (a filling is dominated
if putting a larger piece in place of some of its pieces wastes less), and a filling is
used as often as the counts allow. The search branches over fillings, bounds the number
of sequences by the waste so far, and starts from a best-fit solution as incumbent. It
ends when the incumbent meets the lower bound, or after a fixed number of nodes.
"""

from __future__ import annotations

import functools
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.corpus import read, stored, tokenizer_path
from ledgerlens.llm.wordcodes import encoded

CAPACITY = 2048
SEPARATOR = 0
_ID_BYTES = 4
SEARCH_NODES = 20_000
FILLINGS = 4        # branches tried at a node, least waste first
_FILLING_STEPS = 400  # pieces tried while the fillings of one room are enumerated

#: A sequence's piece lengths, and how many sequences look like that.
Pattern = tuple[tuple[int, ...], int]


def best_fit(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Best-fit decreasing on a histogram: each piece goes where the least room is left."""
    open_: dict[int, Counter] = {}  # room left -> patterns with that room

    def put(pattern: tuple[int, ...], n: int) -> None:
        open_.setdefault(capacity - sum(pattern), Counter())[pattern] += n

    for length in sorted(counts, reverse=True):
        left = counts[length]
        for room in sorted(r for r in open_ if r >= length):
            for pattern, n in list(open_[room].items()):
                # Sequences that take all they can hold, then one that takes the rest.
                each = min(room // length, left)
                if not each:
                    break
                full = min(n, left // each)
                open_[room][pattern] -= full
                if not open_[room][pattern]:
                    del open_[room][pattern]
                put(pattern + (length,) * each, full)
                left -= full * each
            if not open_[room]:
                del open_[room]
        each = capacity // length
        if left // each:
            put((length,) * each, left // each)
        if left % each:
            put((length,) * (left % each), 1)
    return [(p, n) for patterns in open_.values() for p, n in patterns.items()]


def fillings(room: int, lengths: list[int], counts: dict[int, int]) -> list[tuple[int, ...]]:
    """Undominated fillings of ``room`` with pieces of ``lengths`` (descending), least waste first.

    A piece that fits the room exactly dominates every other filling. Otherwise a filling is
    kept only if no unused piece is longer than one of its pieces and still fits in its place.
    """
    if counts.get(room):
        return [(room,)]
    found: list[tuple[int, tuple[int, ...]]] = []
    steps = 0

    def extend(start: int, left: int, chosen: tuple[int, ...]) -> bool:
        """Add pieces from ``start`` on; True once nothing better can be found."""
        nonlocal steps
        fits = False
        for k in range(start, len(lengths)):
            length = lengths[k]
            if length > left or chosen.count(length) >= counts[length]:
                continue
            fits = True
            steps += 1
            if steps > _FILLING_STEPS:
                return True
            if extend(k, left - length, chosen + (length,)):
                return True
        if not fits and chosen:
            dominated = any(counts[x] > chosen.count(x) for piece in set(chosen)
                            for x in range(piece + 1, piece + left + 1) if x in counts)
            if not dominated:
                found.append((left, chosen))
            return left == 0
        return False

    extend(0, room, ())
    return [chosen for _, chosen in sorted(found, key=lambda f: (f[0], len(f[1])))[:FILLINGS]] or [()]


def plan(counts: dict[int, int], capacity: int = CAPACITY, nodes: int = SEARCH_NODES) -> list[Pattern]:
    """Sequences of at most ``capacity`` that take all pieces, as few as the search finds."""
    best = best_fit(counts, capacity)
    fewest = sum(n for _, n in best)
    total = sum(length * n for length, n in counts.items())
    least = max(-(-total // capacity), sum(n for length, n in counts.items() if 2 * length > capacity))
    # Depth first over (counts left, patterns so far, sequences so far, waste so far).
    stack = [({k: n for k, n in counts.items() if n}, (), 0, 0)]
    while stack and fewest > least and nodes:
        nodes -= 1
        left, chain, used, waste = stack.pop()
        if not left:
            if used < fewest:
                best, fewest = [], used
                while chain:
                    chain, pattern = chain
                    best.append(pattern)
            continue
        if -(-(total + waste) // capacity) >= fewest:
            continue  # even without further waste this branch needs as many sequences
        lengths = sorted(left, reverse=True)
        largest = lengths[0]
        left_beside = {**left, largest: left[largest] - 1}
        options = fillings(capacity - largest, [x for x in lengths if left_beside[x]], left_beside)
        for filling in reversed(options):
            pattern = (largest, *filling)
            uses = Counter(pattern)
            times = min(left[length] // n for length, n in uses.items())
            after = {k: n - times * uses[k] for k, n in left.items() if n > times * uses[k]}
            stack.append((after, (chain, (pattern, times)), used + times,
                          waste + times * (capacity - sum(pattern))))
    return best


def slots(patterns: list[Pattern], capacity: int) -> dict[str, np.ndarray]:
    """Where the pieces of each length go, by their number within the length.

    Each row is a run of pieces: those of ``key // span`` tokens numbered from ``key % span``
    on stand at ``offset`` in the sequences from ``sequence`` on, one piece in each.
    """
    taken: Counter = Counter()
    rows, sequence = [], 0
    for pattern, times in patterns:
        offset = 0
        for length in pattern:
            rows.append((length, taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    rows.sort()
    length, number, sequence_id, offset = np.array(rows, np.int64).reshape(-1, 4).T
    return {"key": _place(length, number), "number": number, "sequence": sequence_id, "offset": offset}


def _place(length: np.ndarray, number: np.ndarray) -> np.ndarray:
    return (length << 48) + number


def _pieces(batches: Iterator[pa.RecordBatch], path: str, capacity: int) -> Iterator[pa.RecordBatch]:
    """Each document's pieces with their ids, numbered by length within the task."""
    task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
    for batch, ids, bounds in encoded(batches, path):
        docs = batch.num_rows
        # The separator after each document.
        ids = np.insert(ids, bounds[1:], SEPARATOR)
        bounds = bounds + np.arange(docs + 1)
        size = np.diff(bounds)
        n_pieces = -(-size // capacity)
        doc = np.repeat(np.arange(docs), n_pieces)
        piece = np.arange(len(doc)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
        start = piece * capacity
        length = np.minimum(size[doc] - start, capacity)
        order = np.argsort(length, kind="stable")
        ranked = length[order]
        number = np.empty_like(order)
        number[order] = np.arange(len(order)) - np.searchsorted(ranked, ranked) + seen[ranked]
        seen += np.bincount(length, minlength=capacity + 1)
        ends = (np.concatenate([[0], np.cumsum(length)]) * _ID_BYTES).astype(np.int32)
        values = pa.Array.from_buffers(
            pa.binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start),
             pa.array(length), pa.array(np.full(len(doc), task, np.int32)), pa.array(number), values],
            ["doc_id", "piece", "start", "length", "task", "number", "ids"])


def _placed(batches: Iterator[pa.RecordBatch], places: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        number = batch.column("number").to_numpy() + batch.column("before").to_numpy()
        row = np.searchsorted(places["key"], _place(batch.column("length").to_numpy(), number), "right") - 1
        sequence = places["sequence"][row] + number - places["number"][row]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids")),
             pa.array(sequence), pa.array(places["offset"][row])],
            ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])


def pack(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` ids.

    Returns a row per piece: ``doc_id``, ``piece``, ``start`` in its document, ``length``, ``ids`` (as
    little-endian unsigned 32-bit integers), ``sequence_id`` and ``offset`` there. A document is its ids and ``SEPARATOR``; only one longer
    than a sequence is cut. A null or empty text is the separator alone. Repeated rows are packed
    each on their own, an empty table gives no rows, and other columns are ignored.
    """
    pieces = stored(documents.select("doc_id", "text").mapInArrow(
        functools.partial(_pieces, path=tokenizer, capacity=capacity),
        "doc_id bigint, piece int, start bigint, length bigint, task int, number bigint, ids binary"),
        "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    # A row per length and task of the step before, however many pieces there are.
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = slots(plan(counts, capacity), capacity)
    return (pieces.join(F.broadcast(before) if _small(before) else before, ["length", "task"])
            .select("doc_id", "piece", "start", "length", "ids", "number", "before")
            .mapInArrow(functools.partial(_placed, places=places),
                        "doc_id bigint, piece int, start bigint, length bigint, ids binary, "
                        "sequence_id bigint, offset bigint"))


def _small(df: DataFrame, rows: int = 500_000) -> bool:
    """Whether ``df`` (three numbers a row) has few enough rows to be sent to every executor."""
    return df.count() <= rows


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        crc = pa.array([zlib.crc32(ids.as_buffer()) for ids in batch.column("ids")], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "piece", "start", "length")), crc,
             *(batch.column(c) for c in ("sequence_id", "offset"))],
            ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])


def digest(packed: DataFrame) -> DataFrame:
    """The rows of :func:`pack` with a CRC-32 of each piece's ids in place of the ids."""
    return packed.mapInArrow(
        _digests, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
        "sequence_id bigint, offset bigint")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of the corpus in ``folder`` stands in its training sequence."""
    return digest(pack(read(spark, folder, "documents"), tokenizer_path()))
