"""Token ids of whole Arrow columns of text, for use inside Spark tasks.

A byte-pair tokenizer with word ends never merges across white space, so a
text's ids are the ids of its white-space separated words in order. Natural text
repeats most of its words: a column is cut into words by Arrow, each *distinct*
word goes through the tokenizer once, and numpy puts the ids back in order. The
ids are the ones the tokenizer returns for the whole text.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

REMEMBERED_WORDS = 700_000
TEXT_BYTES = 3 << 20  # text that is encoded at a time; a longer single text is still taken whole
_TOGETHER = 1 << 20  # word occurrences that are expanded at a time
_ENCODED_TOGETHER = 10_000  # words the tokenizer gets at a time; its results take about 1 KB each


class WordCodes:
    """Encodes columns of text with one tokenizer and remembers recent words.

    Memory is bounded: once more than ``REMEMBERED_WORDS`` are known, only those
    of the latest column are kept. This changes speed, never ids.
    """

    def __init__(self, path: str):
        # A task has one core; the tokenizer's own threads would only spin beside it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _keep_only(self, words: list[str]) -> None:
        """Forget all words but ``words``, which are known."""
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        sizes = self.ends[at + 1] - self.ends[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        self.ids = self.ids[np.repeat(self.ends[at] - ends[:-1], sizes) + np.arange(ends[-1])]
        self.known, self.ends = dict(zip(words, range(len(words)))), ends

    def _learn(self, words: list[str]) -> None:
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self._keep_only([w for w in words if w in self.known])
        if not new:
            return
        sizes, flat = np.empty(len(new), np.int64), []
        for lo in range(0, len(new), _ENCODED_TOGETHER):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(
                new[lo:lo + _ENCODED_TOGETHER], add_special_tokens=False)]
            sizes[lo:lo + len(found)] = list(map(len, found))
            flat.append(np.fromiter(chain.from_iterable(found), np.uint32))
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.ids = np.concatenate([self.ids, *flat])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in a row, and each text's bounds in them (one more than texts).

        A null text has no ids.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        # A letter and the punctuation after it are never one token, and case is dropped:
        # both cut the number of distinct words. Texts that may hold one of the
        # tokenizer's special tokens, whose case counts, are left as they are.
        plain = pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-z])([[:punct:]])", r"\1 \2")
        words = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(texts, "<|"), texts, plain))
        bounds = words.offsets.to_numpy()
        coded = words.flatten().dictionary_encode()
        if isinstance(coded, pa.ChunkedArray):
            coded = coded.combine_chunks()
        distinct = coded.dictionary.to_pylist()
        self._learn(distinct)
        at = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        starts, sizes = self.ends[at], self.ends[at + 1] - self.ends[at]

        occurring = coded.indices.to_numpy(zero_copy_only=False)
        ends = np.zeros(len(occurring) + 1, np.int64)
        np.cumsum(sizes[occurring], out=ends[1:])
        out = np.empty(ends[-1], np.uint32)
        for lo in range(0, len(occurring), _TOGETHER):
            part = occurring[lo:lo + _TOGETHER]
            first, last = ends[lo], ends[lo + len(part)]
            shift = np.repeat(starts[part] - ends[lo:lo + len(part)], sizes[part])
            out[first:last] = self.ids[shift + np.arange(first, last)]
        return out, ends[bounds - bounds[0]]


@functools.lru_cache(maxsize=2)
def word_codes(path: str) -> WordCodes:
    """The process's encoder for the tokenizer file at ``path``."""
    return WordCodes(path)


def text_slices(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``TEXT_BYTES`` of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // TEXT_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for lo, hi in zip(cuts, cuts[1:]):
        yield batch.take(pa.array(range(lo, hi)))  # a copy: Arrow's ascii_lower misreads slices


def encoded(batches: Iterator[pa.RecordBatch], path: str, text: str = "text"
            ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows of the batches with the ids of their ``text`` column and each row's bounds in them."""
    codes = word_codes(path)
    for batch in batches:
        if batch.num_rows:
            for rows in text_slices(batch, text):
                yield rows, *codes.encode(rows.column(text))
            pa.default_memory_pool().release_unused()
