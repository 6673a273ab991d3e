"""Token files and packed sequences against the tokenizer itself.

The texts are made up for the tests.
"""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import packing, token_planes, wordcodes
from ledgerlens.llm.corpus import tokenizer_path
from ledgerlens.llm.wordcodes import WordCodes
from ledgerlens.sources.storage import fresh_path

ODD = [None, "", "   ", "a b \x1c c\x85d", "It's John's, I'LL we've.ok .. a.b,c", "<|endoftext|>a <|EndOfText|>.",
       "\u0130 K e\u0301 \u03a3\u0391\u03a3.", "x\u0301. 123,456", "word " * 3000]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, t, k, "x") for k, t in enumerate(ODD)] + [(3, ODD[3], 0, "y")]
    return spark.createDataFrame(rows, "doc_id long, text string, length long, ids string").repartition(3)


def _ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_word_codes_equal_whole_texts(tokenizer, monkeypatch):
    monkeypatch.setattr("ledgerlens.llm.wordcodes.REMEMBERED_WORDS", 12)  # forget often
    codes = WordCodes(tokenizer_path())
    for texts in (ODD, ODD[::-1], ODD[2:6]):
        ids, bounds = codes.encode(pa.array(texts, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [_ids(tokenizer, t) for t in texts]


def test_long_batches_are_encoded_in_parts(tokenizer, monkeypatch):
    monkeypatch.setattr(wordcodes, "TEXT_BYTES", 20)
    batch = pa.RecordBatch.from_arrays([pa.array(ODD, pa.string())], ["text"])
    parts = list(wordcodes.encoded(iter([batch]), tokenizer_path()))
    assert len(parts) > 2
    got = [ids[a:b].tolist() for _, ids, bounds in parts for a, b in zip(bounds, bounds[1:])]
    assert got == [_ids(tokenizer, t) for t in ODD]


@pytest.mark.parametrize("by_bit", [False, True])
def test_planes_round_trip(by_bit):
    ids = np.random.default_rng(0).integers(0, 1 << 32, 1000, dtype=np.uint32)
    for n in (0, 1, 64, 1000):
        assert (token_planes.from_planes(token_planes.to_planes(ids[:n], by_bit, 64), n, by_bit, 64) == ids[:n]).all()


def test_token_file(spark, documents, tokenizer, monkeypatch):
    path = fresh_path(spark, "tokens-test")
    token_planes.write_ids(documents, tokenizer_path(), path, by_bit=True)
    rows = sorted(token_planes.read_ids(spark, path).collect(), key=lambda r: (r.start, r.doc_id))
    want, start = [], 0
    for doc in sorted([*range(len(ODD)), 3]):
        ids = [*_ids(tokenizer, ODD[doc]), token_planes.END_OF_DOCUMENT]
        want.append((doc, start, ids))
        start += len(ids)
    assert [tuple(r) for r in rows] == want
    digests = {(r.doc_id, r.start): (r.n_tokens, r.ids_crc32) for r in token_planes.file_contents(spark, path).collect()}
    assert digests == {(d, s): (len(i), zlib.crc32(np.array(i, "<u4").tobytes())) for d, s, i in want}


def test_empty_token_file(spark, documents):
    path = fresh_path(spark, "tokens-test")
    token_planes.write_ids(documents.limit(0), tokenizer_path(), path)
    assert token_planes.read_ids(spark, path).count() == 0


def _fewest(items, capacity):
    best = len(items)

    def place(k, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if k == len(items):
            best = len(rooms)
            return
        for room in set(rooms):
            if room >= items[k]:
                rest = list(rooms)
                rest.remove(room)
                place(k + 1, [*rest, room - items[k]])
        place(k + 1, [*rooms, capacity - items[k]])

    place(0, [])
    return best


def test_plan_is_optimal_on_small_sets():
    for seed in range(60):
        rnd = random.Random(seed)
        items = sorted((rnd.randint(1, 20) for _ in range(9)), reverse=True)
        patterns = packing.plan(Counter(items), 20)
        placed = Counter()
        for pattern, n in patterns:
            assert sum(pattern) <= 20
            for length in pattern:
                placed[length] += n
        assert placed == Counter(items)
        assert sum(n for _, n in patterns) == _fewest(items, 20)


def test_packed_pieces(spark, documents, tokenizer):
    rows = packing.pack(documents, tokenizer_path(), capacity=64).collect()
    by_doc: dict[int, dict] = {}
    for r in rows:
        by_doc.setdefault(r.doc_id, {}).setdefault(r.piece, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    for doc, text in enumerate(ODD):
        ids, copies = [*_ids(tokenizer, text), packing.SEPARATOR], 2 if doc == 3 else 1
        assert by_doc[doc] == {k: [(s, ids[s:s + 64])] * copies for k, s in enumerate(range(0, len(ids), 64))}
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack(documents.limit(0), tokenizer_path()).count() == 0
