"""Removing personal data and the terms that give it away.

Addresses and numbers that identify a person are found by patterns. Masking them is not
enough if other words in the text point to the same person, say a name that is hardly ever
seen without one certain address. How much such a term reveals is measured on the corpus:
the information it gives about the entity (pointwise mutual information over their joint
occurrences), and what is left to guess once the term is known. A term that gives most of the
entity's information and leaves at most an even chance is generalised to its kind; one that
leaves hardly any doubt is removed.

Joint occurrences are counted over whole documents. Copies of one text are a single piece of
evidence. The fewer there are, the more the estimate is drawn towards the entity's share of all
documents: a name seen once beside an address is generalised, never removed, and an ordinary
word has to be seen with it in two different texts. The verdict rests on these counts, not on
how many other documents the corpus has.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlens.llm.corpus import read, stored
from ledgerlens.llm.wordcodes import text_slices
from ledgerlens.operators.joins import lookup

KINDS = ("email", "ip", "card", "phone")
GENERALISED, REMOVED = "generalised", "removed"
LEAST_GAIN = 0.8  # share of an entity's information that a revealing term gives
GENERALISE_FROM, REMOVE_FROM = 0.5, 0.75  # chance of the entity, once the term is known
NAME_PRIOR, WORD_PRIOR = 1, 2  # texts' worth of evidence that a name or another term tells nothing

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Possessive repeats and starts at whole numbers only: long runs of digits take linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TERM = regex.compile(r"\p{L}{3,}")
_NAME = regex.compile(r"(?<!\p{L}|[.!?]\s)\p{Lu}\p{L}{2,}")  # a capital that no end of a sentence explains

_SPAN = "struct<kind: string, start: int, end: int>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            yield start, m.end()
            done = m.end()


def personal_spans(text: str | None) -> list[Span]:
    """Addresses, card and phone numbers in a text, by start and kind.

    Offsets count code points; the end is exclusive.
    """
    if not text:
        return []
    found = [("email", *span) for span in _emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m.group().split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m.group().replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m.group()) <= 15:
                found.append(("phone", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _entity(text: str, span: Span) -> int:
    """A number for the thing that a span names, however it is written."""
    value = text[span[1]:span[2]].lower()
    if span[0] in ("card", "phone"):
        value = re.sub("[^0-9]", "", value)
    return xxh64_intdigest(f"{span[0]}:{value}") - (1 << 63)


def _span_list(spans: list[list[Span]]) -> pa.Array:
    return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in own] for own in spans], _SPAN_TYPE)


def _spans_of(value: list[dict] | None) -> list[Span]:
    return [(s["kind"], s["start"], s["end"]) for s in value or []]


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Personal data of each document. ``context`` names its text, which is kept only where there is any."""
    for batch in (part for whole in batches for part in text_slices(whole)):
        texts = batch.column("text").to_pylist()
        spans = [personal_spans(t) for t in texts]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), _span_list(spans),
             pa.array([sorted({_entity(t, s) for s in own}) for t, own in zip(texts, spans)], pa.list_(pa.int64())),
             pa.array([t if own else None for t, own in zip(texts, spans)], pa.string()),
             pa.array([_context(t) if own else None for t, own in zip(texts, spans)], pa.int64())],
            ["doc_id", "spans", "entities", "text", "context"])


def _context(text: str) -> int:
    """The number that Spark's ``xxhash64`` gives the text."""
    value = xxh64_intdigest(text, seed=42)
    return value - (1 << 64) if value >> 63 else value


def _context_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's different terms, and whether they are written like names there."""
    for batch in (part for whole in batches for part in text_slices(whole)):
        contexts, terms, names = [], [], []
        for context, text in zip(batch.column("context").to_pylist(), batch.column("text").to_pylist()):
            own = {t.lower() for t in set(_TERM.findall(text))}
            capitals = {t.lower() for t in _NAME.findall(text)}
            contexts += [context] * len(own)
            terms += own
            names += map(capitals.__contains__, own)
        yield pa.RecordBatch.from_arrays(
            [pa.array(contexts, pa.int64()), pa.array(terms, pa.string()), pa.array(names, pa.bool_())],
            ["context", "term", "name"])


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of a run of rows have each term."""
    for batch in (part for whole in batches for part in text_slices(whole)):
        letters = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(batch.column("text"), "")), r"\PL+", " ")
        words = pc.ascii_split_whitespace(letters)
        coded = words.flatten().dictionary_encode()
        terms = coded.dictionary
        row = np.repeat(np.arange(len(words), dtype=np.int64), pc.list_value_length(words).to_numpy(zero_copy_only=False))
        pairs = np.unique(row * max(1, len(terms)) + coded.indices.to_numpy(zero_copy_only=False))
        counts = np.bincount(pairs % max(1, len(terms)), minlength=len(terms))
        yield pa.RecordBatch.from_arrays([terms, pa.array(counts, pa.int64())], ["term", "n"])


def _mentioning_texts(found: DataFrame) -> DataFrame:
    """The different texts with personal data, and how many documents have each."""
    return found.where("text IS NOT NULL").groupBy("context").agg(
        F.count(F.lit(1)).alias("copies"), F.first("text").alias("text"), F.first("spans").alias("spans"),
        F.first("entities").alias("entities"))


def revealing_terms(documents: DataFrame, texts: DataFrame) -> DataFrame:
    """``context``, ``term`` and ``chance``: terms of each text that give away an entity in it, and how surely.

    ``texts`` holds the different texts with personal data. All documents count.
    """
    n = float(max(2, documents.count()))
    totals = stored(documents.select("text").mapInArrow(_term_counts, "term string, n bigint")
                    .where(F.length("term") >= 3).groupBy("term").agg(F.sum("n").alias("total")), "term-totals")
    # However large the corpus, only so many terms can be in a thousandth of its documents.
    frequent = totals.where(F.col("total") > n / 1000).withColumnRenamed("total", "often")
    mentioned = texts.select("context", "copies", F.explode("entities").alias("entity"))
    mentions = mentioned.groupBy("entity").agg(F.least(F.sum("copies"), F.lit(n - 1)).alias("mentions"))
    entities = lookup(mentioned, mentions, "entity", "context")

    # The chance of an entity can reach a half only if half of the term's documents mention it.
    possible = lambda total: F.col(total) <= F.col("mentions") / GENERALISE_FROM
    terms = (texts.select("context", "text").mapInArrow(_context_terms, "context bigint, term string, name boolean")
             .join(F.broadcast(frequent), "term", "left"))
    pairs = stored(terms.join(entities, "context").where(F.col("often").isNull() | possible("often"))
                   .join(totals, "term").where(possible("total"))
                   .select("context", "copies", F.struct("entity", "term").alias("pair"), "name", "mentions", "total"),
                   "term-pairs")

    contexts = F.count(F.lit(1))
    prior = F.when(F.max("name"), NAME_PRIOR).otherwise(WORD_PRIOR)
    overall = F.first("mentions") / n
    chance = F.least(F.lit(1.0), (F.sum("copies") / F.first("total") * contexts + overall * prior) / (contexts + prior))
    revealing = (pairs.groupBy("pair").agg(chance.alias("chance"), overall.alias("overall"))
                 .where((F.col("chance") >= GENERALISE_FROM)
                        & (1 - F.log("chance") / F.log("overall") >= LEAST_GAIN)).select("pair", "chance"))
    return (lookup(pairs.select("context", "pair"), revealing, "pair", "context")
            .groupBy("context", "pair.term").agg(F.max("chance").alias("chance")))


def _all_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the spans of each text's revealing terms to its personal data."""
    order = (*KINDS, GENERALISED, REMOVED)
    for batch in (part for whole in batches for part in text_slices(whole)):
        out = []
        for text, spans, terms in zip(*(batch.column(c).to_pylist() for c in ("text", "spans", "terms"))):
            spans = _spans_of(spans)
            chance = {t["term"]: t["chance"] for t in terms or []}
            taken, at = list(spans), 0
            for m in _TERM.finditer(text) if chance else ():
                while at < len(taken) and taken[at][2] <= m.start():
                    at += 1
                own = chance.get(m.group().lower())
                if own and (at == len(taken) or m.end() <= taken[at][1]):
                    spans.append((REMOVED if own >= REMOVE_FROM else GENERALISED, *m.span()))
            out.append(sorted(spans, key=lambda s: (s[1], order.index(s[0]))))
        yield pa.RecordBatch.from_arrays([batch.column("context"), _span_list(out)], ["context", "spans"])


def _text_spans(documents: DataFrame, found: DataFrame) -> DataFrame:
    """``context`` and all ``spans`` of each different text with personal data."""
    texts = stored(_mentioning_texts(found), "personal-texts")
    terms = revealing_terms(documents, texts).groupBy("context").agg(
        F.collect_list(F.struct("term", "chance")).alias("terms"))
    return texts.join(terms, "context", "left").select("context", "text", "spans", "terms").mapInArrow(
        _all_spans, f"context bigint, spans array<{_SPAN}>")


def _personal_data(documents: DataFrame) -> DataFrame:
    return stored(documents.select("doc_id", "text").mapInArrow(
        _found, f"doc_id bigint, spans array<{_SPAN}>, entities array<bigint>, text string, context bigint"),
        "personal-data")


def sanitisation_spans(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (``kind``, ``start``, ``end``) of all that has to go from each document.

    Revealing terms are looked for in the documents that mention the entity. A null or empty text has no
    spans. Repeated rows get equal results; an empty table gives none. Other columns are ignored.
    """
    found = _personal_data(documents)
    touched = lookup(found.where("context IS NOT NULL").select("doc_id", "context"), _text_spans(documents, found),
                     "context", "doc_id")
    return found.where("context IS NULL").select("doc_id", "spans").union(touched.select("doc_id", "spans"))


def redact(text: str | None, spans: list[Span]) -> str | None:
    """The text with personal data and generalised terms replaced by their kind, and removed terms gone."""
    if not text or not spans:
        return text
    out, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            out += [text[done:start], "" if kind == REMOVED else "<term>" if kind == GENERALISED else f"<{kind}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def _redacted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [redact(t, _spans_of(s)) for t, s in zip(*(batch.column(c).to_pylist() for c in ("text", "spans")))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])


def sanitise(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the sanitised ``text`` of each row of ``documents``, repeated rows and ids included."""
    spans = _text_spans(documents, _personal_data(documents))
    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("context"))
    return lookup(rows, spans, "context", "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        _redacted, "doc_id bigint, text string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    listed = lambda spans: ",".join(f"{k}:{s}:{e}" for k, s, e in spans)
    for batch in batches:
        every = [_spans_of(s) for s in batch.column("spans").to_pylist()]
        base = [[s for s in own if s[0] in KINDS] for own in every]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array([sum(s[0] == kind for s in own) for own in base], pa.int64()) for kind in KINDS),
             pa.array([hashlib.sha256(listed(own).encode()).hexdigest() for own in base], pa.string()),
             pa.array([listed(own) for own in every], pa.string())],
            ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """What has to go from each document in ``folder``: counts by kind, a checksum and all spans."""
    return sanitisation_spans(read(spark, folder, "documents")).mapInArrow(
        _digests, "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
        "base_sha256 string, spans string")
