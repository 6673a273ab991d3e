"""Connected components of a graph given as an edge table, in about log n rounds.

Each round has two steps. The *large* step links every node's larger neighbours to
its smallest neighbour, the *small* step does the same for its smaller neighbours and
itself. Both keep the components and pull their nodes towards the smallest one, so long
chains shrink by half or more per round. A round is a few shuffles of the edge table,
written to the shared checkpoint folder; nothing but two numbers reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.storage import fresh_path, write_table


def _relink(edges: DataFrame, larger: bool) -> DataFrame:
    """One step over edges (a, b) with a > b."""
    if larger:
        seen = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        seen = edges
    smallest = seen.groupBy("a").agg(F.min("b").alias("m"))
    linked = seen.join(smallest, "a")
    if larger:
        out = linked.where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
    else:
        out = linked.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").union(
            smallest.select("a", F.col("m").alias("b")))
    return out.distinct()


def connected_components(edges: DataFrame, rounds: list[int] | None = None) -> DataFrame:
    """Map every node of ``edges`` to the smallest node of its component.

    ``edges`` has two columns of one ordered type; direction, repeats, loops and rows with a
    null are ignored. Returns ``node`` and ``component`` for each node that has a link to
    another one, the smallest included. ``rounds``, if given, gets the number of edges after
    each round.
    """
    a, b = edges.columns
    spark = edges.sparkSession
    links = (edges.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    links = write_table(links, fresh_path(spark, "links"))
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        if rounds is not None:
            rounds.append(now[0])
        links = write_table(_relink(_relink(links, True), False), fresh_path(spark, "links"))
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select("b", "b").distinct()))
