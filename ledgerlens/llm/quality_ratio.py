"""Quality rules: hashed n-gram likelihood ratio of trusted text against the raw corpus.

Words and runs of punctuation, single and in pairs, are hashed into a fixed number of
buckets. Two multinomials are counted over them: one from trusted documents, one from the
whole corpus. A document's score is its log-likelihood ratio between the two, divided by
its number of n-grams, so long and short texts compare. Documents made of what trusted
text lacks, such as symbol noise, tables of fragments or insults, score low. Every document
above a fixed threshold is kept, without any random choice.

Before that, plain counts reject texts that are too short or repeat themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.corpus import read, stored

BUCKETS = 1 << 14
TRUSTED_SAMPLE = 50_000  # trusted documents that the target distribution is counted on, at most
LEAST_RATIO = -0.25      # nats per n-gram
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
_PRIOR_TOKENS = 1000.0    # weight of the corpus itself in the trusted distribution, against chance
_SPACE = r"[\x20\x09-\x0D]+"
_TOKEN = r"[^\s\p{Punct}]+|\p{Punct}+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once per row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words inside windows of ``WINDOW_WORDS`` words that occur at least twice in ``words``.

    Window hashes are built from the hashes of halves, quarters and single words.
    """
    def doubled(hashes: Column, step: int) -> Column:
        return F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - step, F.lit(0))),
                           lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(placed, lambda s: _let(
            F.sort_array(F.transform(
                F.filter(s, lambda x, k: (x["h"] == F.get(s, k + 1)["h"]) | ((k > 0) & (x["h"] == F.get(s, k - 1)["h"]))),
                lambda x: x["i"])),
            lambda at: F.aggregate(F.transform(at, lambda i, k: F.least(
                F.lit(WINDOW_WORDS), F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW_WORDS)))), F.lit(0), lambda a, x: a + x)))

    single = F.transform(words, lambda w: F.xxhash64(w))
    windows = _let(single, lambda h: _let(doubled(h, 1), lambda h2: _let(doubled(h2, 2), lambda h4: doubled(h4, 4))))
    return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_counts(text: str = "text") -> Column:
    """The ``COUNTS`` of a whole text as a struct of longs; a null text counts as having no words."""
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(whole, _SPACE), lambda w: w != "")
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    symbols = F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", ""))
    return _let(words, lambda w: _let(lines, lambda x: F.struct(*[c.cast("long").alias(name) for name, c in zip(COUNTS, (
        F.size(w), F.length(F.array_join(w, "")), symbols, F.size(x) - F.size(F.array_distinct(x)), _repeated_words(w)))])))


def _grams(text: str = "text") -> Column:
    """Bucket of every single token and every pair of neighbours."""
    tokens = F.transform(F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(_TOKEN), F.lit(0)),
                         lambda t: F.xxhash64(t))
    bucket = lambda h: h.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")
    return _let(tokens, lambda t: F.concat(F.transform(t, bucket), F.transform(
        F.slice(t, 1, F.greatest(F.size(t) - 1, F.lit(0))), lambda h, i: bucket(F.xxhash64(h, F.get(t, i + 1))))))


def bucket_ratios(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """``bucket`` and ``ratio``: log of its share in trusted text over its share in all text.

    ``trusted`` lists ids (``doc_id``). All documents count for the raw corpus; of the trusted ones,
    up to ``TRUSTED_SAMPLE``, chosen by a hash, also count for the target.
    """
    chosen = (trusted.select(F.col("doc_id").alias("_trusted")).where("_trusted IS NOT NULL").distinct()
              .orderBy(F.xxhash64("_trusted"), "_trusted").limit(TRUSTED_SAMPLE))
    marked = documents.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_trusted"), "left")
    counts = (marked.select(F.col("_trusted").isNotNull().cast("int").alias("t"), F.explode(_grams()).alias("bucket"))
              .groupBy("bucket").agg(F.count(F.lit(1)).alias("raw"), F.sum("t").alias("target")))
    counts = stored(counts, "bucket-counts")
    total = counts.agg(F.sum("raw").alias("r"), F.sum("target").alias("t")).first()
    common = F.col("raw") / F.lit(float(total["r"] or 1))
    trust = (F.col("target") + _PRIOR_TOKENS * common) / F.lit(float((total["t"] or 0) + _PRIOR_TOKENS))
    return counts.select("bucket", F.log(trust / common).alias("ratio"))


def judge(documents: DataFrame, trusted: DataFrame, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Counts, score and verdict of every document.

    Returns ``doc_id``, the counts of :func:`text_counts`, ``base_failed``, ``kept`` and ``ratio``. A
    text without words, null included, fails the base rules and has ratio 0; so has every text if no
    document is trusted. Rows that repeat a ``doc_id`` and text are judged alike, each in a row of its
    own. An empty table gives no rows, and other columns are ignored.
    """
    keys = [F.col("doc_id"), F.xxhash64("text").alias("version")]
    # BUCKETS rows of two numbers.
    ratios = F.broadcast(bucket_ratios(documents, trusted))
    # The hash is taken before the n-grams become rows, so once per text.
    scores = (documents.select(*keys, _grams().alias("grams"))
              .select("doc_id", "version", F.explode("grams").alias("bucket")).join(ratios, "bucket")
              .groupBy(F.col("doc_id").alias("_doc"), F.col("version").alias("_version")).agg(F.avg("ratio").alias("ratio")))
    counted = documents.select(*keys, text_counts().alias("counts")).select("doc_id", "version", "counts.*")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    ratio = F.coalesce("ratio", F.lit(0.0))
    return (counted.join(scores, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("version") == F.col("_version")), "left")
            .select("doc_id", *COUNTS, failed.alias("base_failed"),
                    (~failed & (ratio >= least_ratio)).alias("kept"), ratio.alias("ratio")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all documents in ``folder``, trusting those labelled as good and not toxic."""
    labels = read(spark, folder, "labels")
    return judge(read(spark, folder, "documents"), labels.where("quality = 1 AND toxic = 0"))
