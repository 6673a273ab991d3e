"""Language identification with a string kernel, Nystroem landmarks and kernel ridge regression.

The blended-spectrum presence kernel of two texts counts the character n-grams, of all
lengths up to three bytes of UTF-8, that both contain, normalised to 1 for equal sets.
Comparing every text with every training text would not scale, so the kernel is taken
against a few landmark texts only, which span the feature space. One-versus-rest ridge
regression in that space gives a score per language.

The model is fitted on a bounded sample of labelled documents. Its weights are then one
matrix from n-grams to languages, and whole batches of texts are scored by one product.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.corpus import read

UNKNOWN = "und"
SAMPLE = 1_200      # labelled documents that the model is fitted on, spread over the languages
LANDMARKS = 240
RIDGE = 0.1
HELD_OUT_FOLDS = 5
LOST = 0.001        # share of held-out documents that may be less clear than the limit's starting point
SLACK = 0.7         # the limit as a share of that point, for texts unlike the held-out ones

_TOGETHER = 128     # texts scored in one matrix product
_FIRST_PAIR, _FIRST_TRIPLE, _ALL_GRAMS = 1 << 8, (1 << 8) + (1 << 16), (1 << 8) + (1 << 16) + (1 << 24)
_BLANK = _FIRST_TRIPLE + 0x202020
_LETTER = regex.compile(r"\p{L}")
#: Digits, punctuation and white space say nothing about a language: all become spaces.
_LETTERS_ONLY = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def _grams(text: str) -> np.ndarray:
    """Numbers of all n-grams in the text, with repeats."""
    x = np.frombuffer(text.lower().encode(errors="replace").translate(_LETTERS_ONLY), np.uint8).astype(np.int32)
    pairs = (x[:-1] << 8) + x[1:]
    return np.concatenate([x, pairs + _FIRST_PAIR, (pairs[:-1] << 8) + x[2:] + _FIRST_TRIPLE])


@dataclass
class LanguageModel:
    languages: list[str]
    grams: np.ndarray    # the landmarks' n-grams
    weights: np.ndarray  # n-gram x language

    def scorer(self) -> "_Scorer":
        return _Scorer(self)


class _Scorer:
    def __init__(self, model: LanguageModel):
        self.model = model
        self.column = np.zeros(_ALL_GRAMS, np.uint16 if len(model.grams) < 1 << 16 else np.int32)
        self.column[model.grams] = np.arange(1, len(model.grams) + 1)

    def presence(self, texts: list[str]) -> np.ndarray:
        """Which of the landmarks' n-grams each text has, with rows normalised to length 1."""
        found = np.zeros((len(texts), len(self.model.grams) + 1), np.float32)
        for row, text in zip(found, texts):
            row[self.column[_grams(text)]] = 1
        found = found[:, 1:]
        return found / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))

    def known_share(self, text: str) -> float:
        """Share of the text's triples of bytes that the landmarks have, blanks aside."""
        grams = _grams(text)
        triples = grams[(grams >= _FIRST_TRIPLE) & (grams != _BLANK)]
        return float(np.mean(self.column[triples if len(triples) else grams] > 0))

    def clarity(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The best language of each text, and its score times the share of n-grams known.

        The score alone does not tell: a text without any known n-gram is in the middle of the scale.
        """
        languages, scores = self.predict(texts)
        known = [self.known_share(t) if l != UNKNOWN else 0.0 for t, l in zip(texts, languages)]
        return languages, scores * np.array(known)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The best language of each text and its score from 0 to 1."""
        languages = np.full(len(texts), UNKNOWN, object)
        scores = np.zeros(len(texts))
        if self.model.languages:
            lettered = [k for k, t in enumerate(texts) if t and _LETTER.search(t)]
            for lo in range(0, len(lettered), _TOGETHER):
                rows = lettered[lo:lo + _TOGETHER]
                each = self.presence([texts[k] for k in rows]) @ self.model.weights
                languages[rows] = np.array(self.model.languages, object)[each.argmax(axis=1)]
                scores[rows] = np.clip((each.max(axis=1) + 1) / 2, 0, 1)
        return languages.tolist(), scores


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training, by a checksum of its id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % HELD_OUT_FOLDS == 0


def _gram_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [np.unique(_grams(t.as_py())).astype("<i4").tobytes() for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang"), batch.column("priority"), pa.array(sets, pa.binary())],
            ["lang", "priority", "grams"])


def fit(documents: DataFrame, sample: int = SAMPLE, landmarks: int = LANDMARKS) -> LanguageModel:
    """Fit the classifier on up to ``sample`` documents with text and a language.

    Every language gets about the same number of them, or all that it has, chosen by a hash.
    """
    labelled = documents.where("lang IS NOT NULL AND text IS NOT NULL").where(F.col("text").rlike(r"\p{L}"))
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("_n"))
    chance = (F.xxhash64("doc_id").bitwiseAND(F.lit((1 << 52) - 1)) + 1) / float(1 << 52)
    chosen = (labelled.select("doc_id", "lang").join(sizes, "lang")
              .select("doc_id", (chance * F.col("_n")).alias("priority")).orderBy("priority", "doc_id").limit(sample))
    # At most ``sample`` rows of two numbers.
    texts = labelled.join(F.broadcast(chosen), "doc_id").select("lang", "priority", "text")
    rows = texts.mapInArrow(_gram_sets, "lang string, priority double, grams binary").orderBy("priority").limit(
        sample).collect()
    if not rows:
        return LanguageModel([], np.zeros(0, np.int32), np.zeros((0, 0), np.float32))

    languages = sorted({r["lang"] for r in rows})
    sets = [np.frombuffer(r["grams"], "<i4") for r in rows]
    grams, seen = np.unique(np.concatenate(sets[:landmarks]), return_counts=True)
    grams = grams[seen > 1] if (seen > 1).any() else grams
    x = np.zeros((len(sets), len(grams)), np.float32)
    for row, own in zip(x, sets):
        row[np.isin(grams, own, assume_unique=True)] = 1
    x /= np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1))
    marks = x[:landmarks]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    solid = values > 1e-6 * values.max()
    to_space = vectors[:, solid] / np.sqrt(values[solid])  # kernel against landmarks -> features
    features = (x @ marks.T) @ to_space
    target = np.where(np.array([r["lang"] for r in rows])[:, None] == np.array(languages), 1.0, -1.0)
    ridge = np.linalg.solve(features.T @ features + RIDGE * np.eye(features.shape[1]), features.T @ target)
    return LanguageModel(languages, grams, (marks.T @ (to_space @ ridge)).astype(np.float32))


def _predicted(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    scorer = model.scorer()
    for batch in batches:
        language, score = scorer.predict(batch.column("text").to_pylist())
        kept = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(language, pa.string()),
                                          pa.array(score)], [*kept, "lang_pred", "score"])


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of each document, from its whole text alone.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if the model
    saw no labelled document. Repeated rows get equal results; an empty table gives none.
    """
    return (documents.select("doc_id", held_out().alias("held_out"), "text")
            .mapInArrow(functools.partial(_predicted, model=model),
                        "doc_id bigint, held_out boolean, lang_pred string, score double"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document in ``folder``, learning from four fifths of them."""
    documents = read(spark, folder, "documents")
    return identify(documents, fit(documents.where(~held_out())))


def _clarity(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    """How clear the language of each labelled text is, where the model finds the right one."""
    scorer = model.scorer()
    for batch in batches:
        language, clarity = scorer.clarity(batch.column("text").to_pylist())
        right = np.array(language, object) == np.array(batch.column("lang").to_pylist(), object)
        yield pa.RecordBatch.from_arrays([pa.array(clarity[right])], ["clarity"])


def least_clarity(documents: DataFrame, model: LanguageModel) -> float:
    """The clarity below which a text is in none of the model's languages.

    It is taken from labelled documents that the model has not seen, or from all if there are none.
    """
    labelled = documents.where("lang IS NOT NULL").select("lang", "text", held_out().alias("held_out"))
    for known in (labelled.where("held_out"), labelled):
        low = known.select("lang", "text").mapInArrow(functools.partial(_clarity, model=model), "clarity double").agg(
            F.percentile_approx("clarity", LOST, 100_000)).first()[0]
        if low is not None:
            return SLACK * low
    return 0.0


def _clear(batches: Iterator[pa.RecordBatch], model: LanguageModel, least: float) -> Iterator[pa.RecordBatch]:
    """The rows whose text is clearly in one of the model's languages."""
    scorer = model.scorer()
    for batch in batches:
        language, clarity = scorer.clarity(batch.column("text").to_pylist())
        yield batch.filter(pa.array((np.array(language, object) != UNKNOWN) & (clarity >= least), pa.bool_()))


def in_known_language(documents: DataFrame) -> DataFrame:
    """Drop documents without letters and those that are not clearly in a learned language.

    Every row is judged by its own text, whatever other rows share its ``doc_id``. If no document has a
    language to learn from, there is nothing to judge by, and all stay.
    """
    model = fit(documents.where(~held_out()))
    if not model.languages:
        return documents
    return documents.mapInArrow(functools.partial(_clear, model=model, least=least_clarity(documents, model)), documents.schema)
