"""Line deduplication: later copies of repeated line runs are deleted across the corpus.

Every document is a sequence of line ids, and a suffix array over these sequences shows
which runs of lines occur more than once. It is built by prefix doubling: ranks order all
positions by their first line, then by the first two, four and so on, each round ranking
pairs of earlier ranks. Positions that share their first n lines form a
longest-common-prefix interval; it is found by two overlapping ranks that cover n lines.
In each interval the first copy in the order of ``doc_id`` stays. Together, the intervals
of at least ``min_words`` words cover exactly the maximal repeated runs of that size.

A short line such as "Yes." comes back by chance, so a run with fewer words only counts if its
interval holds many documents: then it is boilerplate.

Lines that occur once cannot be in a repeated run and drop out before the first round, and
so do positions whose run has become unique. Ranks come from a range partitioning of
*distinct* pairs, so a line that fills a third of the corpus is one row there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.corpus import read, stored
from ledgerlens.operators.joins import lookup
from ledgerlens.operators.tiling import with_global_position

MIN_WORDS = 10
MANY_DOCUMENTS = 20  # that share a shorter run, from which on its later copies go, too
_WORD = r"[^\x20\x09-\x0D]+"
#: A document: equal rows are one, and rows that share a doc_id but not the text are two.
_DOC = ["doc", "version"]


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def _ranked(pairs: DataFrame) -> DataFrame:
    """Replace (a, b) by the pair's rank among all pairs that occur more than once."""
    repeated = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("a", "b")
    ranks = with_global_position(repeated, [F.col("a"), F.col("b")], name="rank")
    return pairs.join(ranks, ["a", "b"]).drop("a", "b")


def _sequences(positions: DataFrame, label: str) -> DataFrame:
    """A row per document with its positions in order."""
    return stored(positions.groupBy(*_DOC).agg(
        F.sort_array(F.collect_set(F.struct(*[c for c in ("at", "rank", "line", "words", "ends")
                                              if c in positions.columns]))).alias("s")), label)


def _run_ends(min_words: int) -> Column:
    """For each position, the lengths of runs from there that just reach ``min_words``.

    They have enough words, but not without their first or not without their last line. Every
    longer repeated run is the union of such runs inside it.
    """
    def words(j: Column, n: Column) -> Column:
        return F.aggregate(F.slice("s", j + 1, n), F.lit(0), lambda acc, x: acc + x["words"])

    def ends(x: Column, j: Column) -> Column:
        lengths = F.sequence(F.lit(1), F.least(F.lit(min_words), F.size("s") - j))
        last = lambda n: F.get("s", j + n - 1)
        reached = F.filter(lengths, lambda n: (last(n)["at"] == x["at"] + n - 1) & words(j, n).between(
            min_words, F.greatest(x["words"], last(n)["words"]) + min_words - 1))
        return F.struct(x["at"].alias("at"), x["rank"].alias("rank"), x["line"].alias("line"), F.transform(
            reached, lambda n: F.struct(n.alias("n"), last(n)["line"].alias("last"))).alias("ends"))

    return F.transform("s", ends)


def repeated_runs(documents: DataFrame, min_words: int = MIN_WORDS, many: int = MANY_DOCUMENTS) -> DataFrame:
    """Later copies of repeated runs: ``doc``, ``version``, and lines ``first`` to ``last`` from 0.

    Each line of a short run in ``many`` documents is in as many, so single lines stand for such runs.

    ``version`` is a hash that tells apart texts with the same ``doc``. Runs overlap.
    """
    lines = documents.select(
        F.col("doc_id").alias("doc"), F.xxhash64("text").alias("version"),
        F.posexplode(F.filter(F.transform(_lines("text"), lambda x, i: F.struct(i.alias("line"), x.alias("text"))),
                              lambda x: x["text"].rlike(_WORD))).alias("at", "x"))
    # Two independent hashes: one alone would collide in a large corpus.
    first = lines.select(*_DOC, "at", "x.line", F.regexp_count("x.text", F.lit(_WORD)).alias("words"),
                         F.xxhash64("x.text").alias("a"), F.xxhash64(F.lit(1), "x.text").alias("b"))
    lines = _sequences(_ranked(first), "lines")
    single = lines.select(*_DOC, F.explode("s").alias("x")).select(
        *_DOC, "x.at", F.col("x.line").alias("first"), F.col("x.line").alias("last"), F.lit(0).alias("n"),
        F.col("x.rank").alias("a"), F.lit(0).cast("bigint").alias("b"))
    level = stored(lines.select(*_DOC, _run_ends(min_words).alias("s")), "runs")
    longest = level.select(F.max(F.array_max(F.flatten(F.transform(
        "s", lambda x: F.transform(x["ends"], lambda e: e["n"])))))).first()[0] or 0

    runs, size = single, 1
    while size <= longest:
        shifted = lambda j, n: F.get("s", j + n - size)

        def of_size(x: Column, j: Column) -> Column:
            own = F.filter(x["ends"], lambda e: (e["n"] >= size) & (e["n"] < 2 * size)
                           & (shifted(j, e["n"])["at"] == x["at"] + e["n"] - size))
            return F.transform(own, lambda e: F.struct(
                x["at"].alias("at"), x["line"].alias("first"), e["last"].alias("last"), e["n"].alias("n"),
                x["rank"].alias("a"), shifted(j, e["n"])["rank"].alias("b")))

        here = level.select(*_DOC, F.explode(F.flatten(F.transform("s", of_size))).alias("r")).select(*_DOC, "r.*")
        runs = runs.union(here)
        if 2 * size <= longest:
            both = F.filter(F.transform("s", lambda x, j: F.struct(
                x.alias("x"), F.get("s", j + size).alias("y"))), lambda p: p["y"]["at"] == p["x"]["at"] + size)
            pairs = level.select(*_DOC, F.explode(both).alias("p")).select(
                *_DOC, "p.x.at", "p.x.line", "p.x.ends", F.col("p.x.rank").alias("a"), F.col("p.y.rank").alias("b"))
            level = _sequences(_ranked(pairs), "runs")
        size *= 2
    place = F.struct(*_DOC, "at")
    runs = runs.select(*_DOC, "first", "last", place.alias("place"), F.struct("n", "a", "b").alias("run"))
    # A document counts once for each interval, however often it has the run.
    holders = runs.where("run.n = 0").select("run", *_DOC).distinct().groupBy("run").count().where(F.col("count") >= many)
    intervals = runs.groupBy("run").agg(F.min("place").alias("kept"), F.max("place").alias("other")).where("kept != other")
    intervals = intervals.where("run.n > 0").union(intervals.where("run.n = 0").join(holders.select("run"), "run", "left_semi"))
    return lookup(runs, intervals.select("run", "kept"), "run", "doc", spread=4).where("place != kept").select(*_DOC, "first", "last")


def delete_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS, many: int = MANY_DOCUMENTS) -> DataFrame:
    """Documents without later copies of line runs that have ``min_words`` words or are in ``many`` documents.

    All columns are returned; ``text`` is shortened and ``deleted_lines`` is added, or replaced. Copies are
    counted in the order of ``doc_id`` (nulls first) and of lines. Lines without a word never make
    a run, but go with the run around them. Null, empty and unrepeated texts stay as they are, and
    equal rows with one ``doc_id`` count as one document. An empty table stays empty.
    """
    runs = repeated_runs(documents, min_words, many)
    earlier = Window.partitionBy(*_DOC).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    gaps = runs.distinct().withColumn("free", F.coalesce(F.max("last").over(earlier) + 1, F.lit(0)))
    # Lines to keep lie between the runs: pieces (start, size), then all from ``rest`` on.
    kept = gaps.groupBy(*_DOC).agg(
        F.sort_array(F.collect_list(F.when(F.col("first") > F.col("free"), F.struct(
            "free", (F.col("first") - F.col("free")).alias("size"))))).alias("_pieces"),
        (F.max("last") + 1).alias("_rest"),
        (F.max("last") + 1 - F.sum(F.greatest(F.col("first") - F.col("free"), F.lit(0)))).cast("int").alias("_gone"))
    plain = documents.withColumn("_version", F.xxhash64("text"))
    joined = plain.join(kept, plain["doc_id"].eqNullSafe(kept["doc"]) & (plain["_version"] == kept["version"]), "left")
    lines = _lines("text")
    left = F.concat(F.flatten(F.transform("_pieces", lambda p: F.slice(lines, p["free"] + 1, p["size"]))),
                    F.slice(lines, F.col("_rest") + 1, F.size(lines)))
    text = F.when(F.col("_rest").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    return joined.select(*[text.alias(c) if c == "text" else plain[c] for c in documents.columns if c != "deleted_lines"],
                         F.coalesce("_gone", F.lit(0)).alias("deleted_lines"))


def corpus_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder`` without later copies of repeated line runs."""
    return delete_repeated_lines(read(spark, folder, "documents"))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """Delete repeated runs and drop the documents that had words and have none left."""
    shorter = delete_repeated_lines(documents)
    return shorter.where((F.col("deleted_lines") == 0) | F.col("text").rlike(_WORD)).select(*documents.columns)
