"""Exact top-k inner-product search by reading sorted lists, without random access.

Every dimension has a list of the stored vectors sorted by their value there. A query
reads each list from the end that raises its score most: from the largest value where its
own component is positive, from the smallest where it is negative. After each stretch,
a vector's score has a lower and an upper bound: values not read yet lie between the
list's far end and the last value read. Vectors whose upper bound is below the k-th best
lower bound cannot qualify. Reading stops when few others are left, whose final scores are
then resolved.

The bounds of a block of queries against a block of vectors are two matrix products with
clipped values, so numpy does the work. Spark pairs every block of queries with every
block of vectors and merges the blocks' best results.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.corpus import read, stored

TOP = 20
SCALE = 64
QUERY_EVERY = 20
QUERY_BLOCK = 512
VECTOR_BLOCK = 8192
#: How far the lists have been read, as shares of their length, when bounds are compared. With many dimensions, bounds
#: exclude next to nothing before most of each list is read.
STRETCHES = (0.9, 0.97)
_FEW = 8  # resolve once no query has more than this many times k vectors left
_PAIRS = 1 << 17  # final scores resolved at a time


def still_possible(q: np.ndarray, x: np.ndarray, own: np.ndarray, k: int = TOP,
                   stretches: tuple[float, ...] = STRETCHES) -> np.ndarray:
    """Which vectors (columns) may be among a query's ``k`` best after reading the lists. ``own`` marks pairs to leave out."""
    n, alive = len(x), ~own
    weights = np.hstack([np.maximum(q, 0), np.minimum(q, 0)])
    lists = np.sort(x, axis=0)
    low, high = lists[0], lists[-1]
    for share in stretches:
        read_ = max(1, int(share * n))
        top, bottom = lists[n - read_], lists[read_ - 1]
        upper = weights @ np.hstack([np.maximum(x, top), np.minimum(x, bottom)]).T
        lower = weights @ np.hstack([np.where(x >= top, x, low), np.where(x <= bottom, x, high)]).T
        lower[own] = -np.inf
        alive &= upper >= np.partition(lower, n - k, axis=1)[:, n - k][:, None]
        if alive.sum(axis=1).max(initial=0) <= _FEW * k:
            break
    return alive


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, vector_ids: np.ndarray,
                  k: int = TOP) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best vectors of a block for each query: query ids, vector ids and scores.

    Vectors and queries are integers. Ties go to the smaller id; a query's own id is left out.
    """
    reach = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    kind = np.float32 if reach < 2 ** 24 else np.float64 if reach < 2 ** 53 else object
    q, x = queries.astype(kind), vectors.astype(kind)
    own = query_ids[:, None] == vector_ids[None, :]
    bounded = len(x) > _FEW * k and kind is not object  # a few vectors are simply read to the end
    row, column = np.nonzero(still_possible(q, x, own, k) if bounded else ~own)
    score = np.empty(len(row), kind)
    for start in range(0, len(row), _PAIRS):
        part = slice(start, start + _PAIRS)
        score[part] = (q[row[part]] * x[column[part]]).sum(axis=1)
    order = np.lexsort((vector_ids[column], -score, row))
    row, column, score = row[order], column[order], score[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < k
    return query_ids[row[best]], vector_ids[column[best]], score[best].astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Join rows (vec_id, values) into blocks of up to ``rows``: their ids and one flat value list."""
    held: list[pa.RecordBatch] = []

    def block(part: pa.Table) -> pa.RecordBatch:
        values = part.column("values").combine_chunks().flatten()
        return pa.RecordBatch.from_arrays(
            [pa.array([part.column("vec_id").to_pylist()], pa.list_(pa.int64())),
             pa.array([values.to_numpy().astype("<i8").tobytes()], pa.binary())], ["ids", "values"])

    for batch in batches:
        held.append(batch)
        while sum(b.num_rows for b in held) >= rows:
            table = pa.Table.from_batches(held)
            yield block(table.slice(0, rows))
            held = table.slice(rows).to_batches()
    if sum(b.num_rows for b in held):
        yield block(pa.Table.from_batches(held))


def _searched(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            ids, query_ids = (batch.column(c)[row].values.to_numpy() for c in ("ids", "query_ids"))
            vectors, queries = (np.frombuffer(batch.column(c)[row].as_py(), "<i8").reshape(len(i), -1)
                                for c, i in (("values", ids), ("query_values", query_ids)))
            found = best_in_block(queries, query_ids, vectors, ids, k)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    Both tables have ``vec_id`` and ``values`` (an array of integers, equally long in both).
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller
    ``vec_id``, and a query does not match its own id. Queries find fewer than ``k`` rows only
    if there are no more vectors. Empty tables give no rows.
    """
    packed = "ids array<bigint>, values binary"
    slices = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = (stored(vectors.select("vec_id", "values").mapInArrow(
        functools.partial(_blocks, rows=VECTOR_BLOCK), packed), "vector-blocks")
        .withColumn("slice", F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(slices)).cast("int")))
    # Every block of queries visits every slice of the vectors.
    asked = (queries.select("vec_id", "values").coalesce(max(1, slices // 8))
             .mapInArrow(functools.partial(_blocks, rows=QUERY_BLOCK), packed)
             .select(F.col("ids").alias("query_ids"), F.col("values").alias("query_values"),
                     F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice")))
    found = blocks.join(asked, "slice").select("ids", "values", "query_ids", "query_values").mapInArrow(
        functools.partial(_searched, k=k), "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def whole_numbers(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """Vectors with each component x as floor(scale * x).

    Vectors that are null or hold a null, infinite or not-a-number component are left out.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return (embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("_x"))
            .where(F.col("_x").isNotNull() & F.forall("_x", finite))
            .select("vec_id", F.transform("_x", lambda x: F.floor(x * F.lit(scale))).alias("values")))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    vectors = whole_numbers(read(spark, folder, "embeddings"))
    return top_matches(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
