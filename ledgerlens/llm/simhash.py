"""Near-duplicate documents by SimHash: fingerprints a few bits apart, linked transitively.

A document's fingerprint has a bit set if more than half of its hashed word shingles
have it set, so texts that share most shingles get fingerprints that differ in few bits.
All pairs within the radius are found exactly:

1. Equal fingerprints are one row from here on, however many documents share them.
2. The 64 bits are cut into ``radius + 2`` blocks. Two fingerprints within the radius
   agree on at least two whole blocks, so only those that share a pair of blocks meet.
3. A bucket of such fingerprints is sorted by population count (set bits) and cut into
   tiles. Tiles are compared by numpy with exclusive-or and bit counts. Tile pairs whose
   population counts are further apart than the radius are skipped: each differing bit
   moves the count by one at most. Large buckets have their tile pairs spread over tasks.
4. Of a tile pair's matches only a spanning forest is passed on, never all pairs, and the
   connected components of these links are the groups.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlens.llm.corpus import read, stored
from ledgerlens.operators.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
TILE = 1024
SPREAD = 16 * TILE  # buckets beyond this are spread over tasks
_SEED = 42
_BITS = 64


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as an unsigned 64-bit integer; zero if it has no word."""
    # On bytes, lower() and split() know ASCII letters and white space only, as asked for.
    line = b" ".join((text or "").encode().lower().split())
    if not line:
        return 0
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == ord(" "))
    starts = np.concatenate([[0], gaps + 1])[:max(1, len(gaps) + 2 - words)].tolist()
    ends = [*gaps.tolist(), len(line)][words - 1:] or [len(line)]
    shingles = map(line.__getitem__, map(slice, starts, ends))
    return _majority(np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, len(starts)))


def _majority(hashes: np.ndarray) -> int:
    """The bits set in over half of ``hashes``.

    Bit b of all eight bytes is counted at once, in the bytes of one 64-bit sum, which holds
    up to 255 hashes.
    """
    lanes = np.uint64(0x0101010101010101)
    firsts = np.arange(0, len(hashes), 255)
    out = 0
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & lanes, firsts)
        counts = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        for byte in np.flatnonzero(2 * counts > len(hashes)):
            out |= 1 << (8 * int(byte) + bit)
    return out


def _fingerprint_rows(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(t.as_py(), words) for t in batch.column("text")], np.uint64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "print"])


def _labels(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """Smallest linked number for each of n nodes joined by the links (left, right)."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def close_links(prints: np.ndarray, other: np.ndarray | None = None, radius: int = MAX_BITS,
                tile: int = TILE) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same prints as all pairs within ``radius`` bits do.

    Pairs are taken within ``prints``, or between ``prints`` and ``other``.
    """
    same = other is None
    left = prints[np.argsort(np.bitwise_count(prints), kind="stable")]
    right = left if same else other[np.argsort(np.bitwise_count(other), kind="stable")]
    left_bits, right_bits = (np.bitwise_count(x).astype(np.int16) for x in (left, right))
    a, b = [], []
    for i in range(0, len(left), tile):
        for j in range(i if same else 0, len(right), tile):
            x, y = left[i:i + tile], right[j:j + tile]
            apart = max(right_bits[j] - left_bits[i:i + tile][-1], left_bits[i] - right_bits[j:j + tile][-1])
            if apart > radius:
                continue
            p, q = np.nonzero(np.bitwise_count(x[:, None] ^ y[None, :]) <= radius)
            nodes = np.concatenate([x, y])
            label = _labels(p, q + len(x), len(nodes))
            linked = nodes != nodes[label]
            a.append(nodes[linked])
            b.append(nodes[label][linked])
    return (np.concatenate(a), np.concatenate(b)) if a else (prints[:0], prints[:0])


def _link_rows(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = [], []
        for left, right in zip(batch.column("prints"), batch.column("others")):
            x = left.values.to_numpy().view(np.uint64)
            y = right.values.to_numpy().view(np.uint64) if right.is_valid else None
            p, q = close_links(x, y, radius)
            a.append(p)
            b.append(q)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(s).view(np.int64)) for s in (a, b)], ["a", "b"])


def _block_keys(blocks: int) -> list[int]:
    """For each pair of blocks, the mask of its bits, as a signed 64-bit integer."""
    cuts = [_BITS * k // blocks for k in range(blocks + 1)]
    masks = [((1 << (hi - lo)) - 1) << lo for lo, hi in zip(cuts, cuts[1:])]
    return [int(np.uint64(x | y).astype(np.int64)) for x, y in combinations(masks, 2)]


def print_links(prints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between the distinct values of column ``print`` that are within ``radius`` bits."""
    keys = F.array(*[F.struct(F.lit(k).alias("band"), F.col("print").bitwiseAND(F.lit(mask)).alias("key"))
                     for k, mask in enumerate(_block_keys(radius + 2))])
    rows = prints.select("print", F.explode(keys).alias("at")).select("print", "at.band", "at.key")
    shared = rows.groupBy("band", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    spread = F.col("n") > SPREAD
    # Tiles of a large bucket: one population count, further cut by a hash.
    part = F.when(spread, F.pmod(F.xxhash64("print"), F.ceil(F.col("n") / (SPREAD // 8)).cast("int")))
    tiles = (rows.join(shared, ["band", "key"])
             .withColumn("bits", F.when(spread, F.bit_count("print"))).withColumn("part", part)
             .groupBy("band", "key", "bits", "part").agg(F.collect_list("print").alias("prints")))
    tiles = stored(tiles, "tiles")
    within = tiles.select("prints", F.lit(None).cast("array<bigint>").alias("others"))
    large = tiles.where("bits IS NOT NULL")
    other = large.select("band", "key", *[F.col(c).alias(f"other_{c}") for c in ("bits", "part")],
                         F.col("prints").alias("others"))
    between = (large.join(other, ["band", "key"])
               .where((F.struct("bits", "part") < F.struct("other_bits", "other_part"))
                      & (F.col("other_bits") - F.col("bits") <= radius))
               .select("prints", "others"))
    return within.union(between).mapInArrow(
        functools.partial(_link_rows, radius=radius), "a bigint, b bigint")


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """Each document's ``fingerprint`` and ``component_id``, the smallest ``doc_id`` it is linked to.

    Null and empty texts have fingerprint zero and are linked like any other. Texts of any length
    are read whole. Repeated rows give repeated results; an empty table gives none. Columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    marked = stored(documents.select("doc_id", "text").mapInArrow(
        functools.partial(_fingerprint_rows, words=words), "doc_id bigint, print bigint"), "fingerprints")
    prints = marked.groupBy("print").agg(F.min("doc_id").alias("first"))
    groups = connected_components(print_links(prints.select("print"), radius))
    member = prints.join(groups, prints["print"] == groups["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("root"))
    smallest = member.groupBy("root").agg(F.min("first").alias("component_id"))
    named = member.join(smallest, "root").select("print", "component_id")
    return marked.join(named, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def corpus_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all documents of the corpus in ``folder``."""
    return near_duplicates(read(spark, folder, "documents"))


def one_of_each(documents: DataFrame) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each near-duplicate group.

    Rows that share this ``doc_id`` all stay. So do rows without a ``doc_id`` if a group has no
    other rows, since nothing tells them apart.
    """
    kept = near_duplicates(documents).where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.col("doc_id").alias("_kept")).distinct()
    return documents.join(kept, documents["doc_id"].eqNullSafe(kept["_kept"]), "left_semi")
