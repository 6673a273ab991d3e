"""Mixing a corpus to target weights when documents belong to domains only in part.

A classifier learned from a labelled table gives every document a probability for each
domain. Documents then get nonnegative rates (how often each is to be used, 1 being once)
so that the expected number of tokens per domain matches the targets. The rates solve a
least-squares problem by projected gradient steps: from rate 1 for all, each step moves a
document by how far its domains are from their targets and cuts negative rates to 0.

A step needs only one number per domain. So Spark sums the domains' token totals over all
documents, and each task replays the steps so far for its own documents; no rates are
stored between steps, and nothing is lost with an executor.
"""

from __future__ import annotations

import functools
import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlens.llm.corpus import read, stored

SAMPLE = 20_000    # labelled documents that the classifier is fitted on, at most
BUCKETS = 1 << 15
STEPS = 40
CLOSE_ENOUGH = 1e-4  # of all tokens, by which a domain may miss its target
TARGETS = {"good": 0.9, "poor": 0.1, "toxic": 0.0}
WHOLE = "good"       # the domain that is used in full and sets the size of the mix
_SMOOTHING = 1.0
_LOG = logging.getLogger(__name__)


def _token_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash bucket of every word and run of punctuation, and each text's bounds in them."""
    apart = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(texts, "")), r"([[:punct:]]+)", r" \1 ")
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(apart))
    coded = words.flatten().dictionary_encode()
    bucket = np.fromiter((xxh64_intdigest(w) % BUCKETS if w else -1 for w in coded.dictionary.to_pylist()),
                         np.int32, len(coded.dictionary))
    found, bounds = bucket[coded.indices.to_numpy(zero_copy_only=False)], words.offsets.to_numpy()
    real = np.concatenate([[0], np.cumsum(found >= 0)])  # an empty text is split into one empty word
    return found[found >= 0], real[bounds - bounds[0]]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of tokens by domain and bucket in the task's documents."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        found, bounds = _token_buckets(batch.column("text"))
        for k, domain in enumerate(batch.column("domain").to_pylist()):
            own = counts.setdefault(domain, np.zeros(BUCKETS, np.int64))
            own += np.bincount(found[bounds[k]:bounds[k + 1]], minlength=BUCKETS)
    for domain, own in counts.items():
        at = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array([domain] * len(at)), pa.array(at), pa.array(own[at])],
                                         ["domain", "bucket", "n"])


def fit_domains(documents: DataFrame, labelled: DataFrame, domains: list[str]) -> np.ndarray:
    """Log-likelihood of each bucket (row) in each domain (column) from labelled documents.

    ``labelled`` has ``doc_id`` and ``domain``. Of it, up to ``SAMPLE`` rows chosen by a hash are used.
    """
    chosen = (labelled.where(F.col("domain").isin(domains)).select(F.col("doc_id").alias("_labelled"), "domain")
              .orderBy(F.xxhash64("_labelled"), "_labelled", "domain").limit(SAMPLE))
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_labelled"))
            .select("domain", "text").mapInArrow(_counted, "domain string, bucket bigint, n bigint")
            .groupBy("domain", "bucket").agg(F.sum("n").alias("n")).collect())
    counts = np.full((BUCKETS, len(domains)), _SMOOTHING)
    for r in rows:
        counts[r["bucket"], domains.index(r["domain"])] += r["n"]
    return np.log(counts / counts.sum(axis=0))


def _members(batches: Iterator[pa.RecordBatch], likelihood: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, bounds = _token_buckets(batch.column("text"))
        score = np.zeros((batch.num_rows, likelihood.shape[1]))
        for k in range(batch.num_rows):
            score[k] = likelihood[found[bounds[k]:bounds[k + 1]]].sum(axis=0)
        share = np.exp(score - score.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("version"), pa.array(np.diff(bounds), pa.int64()),
             pa.array(list(share), pa.list_(pa.float64()))], ["doc_id", "version", "n_tokens", "membership"])


def _rates(membership: np.ndarray, steps: list[np.ndarray], most: float) -> np.ndarray:
    """Rates after the given gradient steps."""
    rate = np.ones(len(membership))
    for step in steps:
        rate = np.clip(rate - membership @ step, 0, most)
    return rate


def _with_rates(batches: Iterator[pa.RecordBatch], steps: list[np.ndarray], most: float, totals: bool
                ) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        member = batch.column("membership").flatten().to_numpy().reshape(batch.num_rows, -1)
        rate = _rates(member, steps, most)
        if totals:
            sums = (rate * batch.column("n_tokens").to_numpy()) @ member
            yield pa.RecordBatch.from_arrays([pa.array(range(len(sums))), pa.array(sums)], ["domain", "tokens"])
        else:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rate)], [*batch.schema.names, "rate"])


def _totals(members: DataFrame, steps: list[np.ndarray], most: float, n_domains: int) -> np.ndarray:
    rows = members.mapInArrow(functools.partial(_with_rates, steps=steps, most=most, totals=True),
                              "domain bigint, tokens double").groupBy("domain").agg(F.sum("tokens").alias("n")).collect()
    out = np.zeros(n_domains)
    for r in rows:
        out[r["domain"]] = r["n"]
    return out


def mixing_rates(documents: DataFrame, labelled: DataFrame, targets: dict[str, float], most: float = np.inf,
                 whole: str | None = None) -> DataFrame:
    """Each document's ``n_tokens``, ``membership`` in the domains of ``targets``, ``rate`` and ``copies``.

    ``version`` is a hash of the text that tells apart documents with the same ``doc_id`` or none.

    ``targets`` gives each domain's share of the tokens. The size of the mix is the largest for which
    no domain with a share is needed more than once on average. If ``whole`` names a domain, the mix takes
    all of that domain instead, and scarce ones are repeated to reach their shares. ``most`` limits a single
    document's rate; with it, a domain that has too little is used in full, and its share is an upper limit.
    If the totals still miss their targets after all steps, the gap is logged. ``copies`` is the rate rounded up or down by a hash of the document, in proportion.

    A null or empty text has no tokens, equal memberships and the rate these give. Equal rows get equal
    results; an empty table gives none. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    domains = list(targets)
    likelihood = fit_domains(documents, labelled, domains)
    columns = "doc_id bigint, version bigint, n_tokens bigint, membership array<double>"
    members = stored(documents.select("doc_id", F.xxhash64("text").alias("version"), "text").mapInArrow(
        functools.partial(_members, likelihood=likelihood), columns), "memberships")
    share = np.array([targets[d] for d in domains]) / sum(targets.values())
    there = _totals(members, [], most, len(domains))
    size = min((n / s for d, n, s in zip(domains, there, share) if s and whole in (None, d)), default=0.0)
    goal = np.where(there > 0, np.minimum(size * share, most * np.maximum(there, 1)), 0)
    # Residuals are weighted by the domains' sizes. With that, a unit step never overshoots.
    steps: list[np.ndarray] = []
    now = there
    while len(steps) < STEPS and np.abs(now - goal).max() > CLOSE_ENOUGH * there.sum():
        steps.append((now - goal) / np.maximum(there, 1))
        now = _totals(members, steps, most, len(domains))
    if (gap := np.abs(now - goal).max()) > CLOSE_ENOUGH * there.sum():
        _LOG.warning("after %d steps, a domain misses its target by %.2f%% of all tokens", len(steps), 100 * gap / there.sum())
    rated = members.mapInArrow(functools.partial(_with_rates, steps=steps, most=most, totals=False),
                               f"{columns}, rate double")
    chance = F.xxhash64(F.lit("copies"), "doc_id", "version").bitwiseAND(F.lit((1 << 52) - 1)) / float(1 << 52)
    return rated.withColumn("copies", F.floor(F.col("rate") + chance))


def label_domains(labels: DataFrame) -> DataFrame:
    """The domain of each labelled document: toxic, or else good or poor."""
    return labels.where("toxic IS NOT NULL AND quality IS NOT NULL").select("doc_id", F.when(
        F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").otherwise("poor").alias("domain"))


def corpus_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Rates that use all good text in ``folder`` once on average and bring the rest to its shares in ``TARGETS``."""
    return mixing_rates(read(spark, folder, "documents"), label_domains(read(spark, folder, "labels")), TARGETS,
                        whole=WHOLE).drop("version")


def mixed(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the mix to ``TARGETS`` takes, each at most once."""
    taken = mixing_rates(documents, label_domains(labels), TARGETS, most=1.0, whole=WHOLE).where("copies > 0").select(
        F.col("doc_id").alias("_taken"), F.col("version").alias("_version")).distinct()
    return documents.join(taken, documents["doc_id"].eqNullSafe(taken["_taken"])
                          & (F.xxhash64(documents["text"]) == taken["_version"]), "left_semi")
