"""Line and document deduplication against brute force on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ledgerlens.llm import line_dedup, simhash


def _without_runs(texts, least, many):
    """Delete lines of runs that occurred before, taking the shortest runs of ``least`` words and lines in ``many`` texts."""
    seen, out = set(), []
    holders = Counter(x for text in texts for x in {x for x in (text or "").split("\n") if x.split()})
    for text in texts:
        lines = (text or "").split("\n")
        worded = [(k, x, len(x.split())) for k, x in enumerate(lines) if x.split()]
        gone = set()
        for a in range(len(worded)):
            for b in range(a, len(worded)):
                run = worded[a:b + 1]
                words, key = sum(w for *_, w in run), tuple(x for _, x, _ in run)
                if key in seen and len(run) == 1 and holders[key[0]] >= many:
                    gone.add(run[0][0])
                if key in seen and words >= least and (words - run[0][2] < least or words - run[-1][2] < least):
                    gone.update(range(run[0][0], run[-1][0] + 1))
                seen.add(key)
        out.append((text if not gone else "\n".join(x for k, x in enumerate(lines) if k not in gone), len(gone)))
    return out


@pytest.mark.parametrize("limits", ((4, 1000), (4, 25), (line_dedup.MIN_WORDS, line_dedup.MANY_DOCUMENTS)))
def test_repeated_runs_are_deleted(spark, limits):
    rnd = random.Random(1)
    lines = ["a b c", "d", "e f", "", "g h i j", "k", " ", "l m"]
    texts = [None, "", *("\n".join(rnd.choice(lines) for _ in range(rnd.randint(0, 12))) for _ in range(50))]
    rows = [(k, t, "x") for k, t in enumerate(texts)]
    documents = spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, line string").repartition(3)
    shorter = line_dedup.delete_repeated_lines(documents, *limits)
    got = {r.doc_id: (r.text, r.deleted_lines) for r in shorter.collect()}
    assert [got[k] for k in range(len(texts))] == _without_runs(texts, *limits)
    assert line_dedup.delete_repeated_lines(shorter, 1000, 1000).agg({"deleted_lines": "sum"}).first()[0] == 0


def test_short_repeated_lines_are_deleted(spark):
    rows = [(1, "Read more.\none two"), (2, "three four\nRead more."), (3, "Read more.\n\nfive")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.delete_repeated_lines(documents, many=2).collect()}
    assert got == {1: rows[0][1], 2: "three four", 3: "\nfive"}


def test_line_dedup_without_repeats(spark):
    documents = spark.createDataFrame([(1, "one\ntwo"), (None, None)], "doc_id long, text string")
    assert sorted(line_dedup.without_repeated_lines(documents).collect(), key=str) == sorted(documents.collect(), key=str)
    assert line_dedup.without_repeated_lines(documents.limit(0)).count() == 0


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    for text in (None, "", " \t", "One", "a b c", "\u00c9 A b C d e", "w " * 600, "the quick brown fox jumps over it"):
        assert simhash.fingerprint(text) == _fingerprint(text)


def test_close_links_join_what_all_pairs_join(monkeypatch):
    rng = np.random.default_rng(4)
    base = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    prints = np.unique(base[rng.integers(0, 12, 300)] ^ np.bitwise_or.reduce(
        np.uint64(1) << rng.integers(0, 64, (3, 300), dtype=np.uint64), axis=0))
    index = {int(p): k for k, p in enumerate(prints)}
    near = np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4)
    a, b = simhash.close_links(prints, tile=16)
    mine = ([index[int(x)] for x in a], [index[int(x)] for x in b])
    label = lambda links: simhash._labels(np.array(links[0]), np.array(links[1]), len(prints)).tolist()
    assert label(mine) == label(near)


def test_near_duplicates(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SPREAD", 8)  # spread buckets from few prints on
    rnd = random.Random(7)
    words = [f"w{k}" for k in range(500)]
    texts = [None, ""]
    for _ in range(6):
        text = [rnd.choice(words) for _ in range(300)]
        for _ in range(12):
            text = list(text)
            text[rnd.randrange(300)] = rnd.choice(words)
            texts.append(" ".join(text))
    prints = np.array([_fingerprint(t) for t in texts], np.uint64)
    want = simhash._labels(*np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4), len(texts))
    documents = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, print int")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(documents).collect()}
    assert got == {k: (f"{int(prints[k]):016x}", int(want[k])) for k in range(len(texts))}
    assert {r.doc_id for r in simhash.one_of_each(documents).collect()} == set(want.tolist())
    assert simhash.near_duplicates(documents.limit(0)).count() == 0


def test_documents_without_an_id_stay(spark):
    rows = [(None, "one text without a copy"), (3, "some other words here"), (4, "some other words here")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in simhash.one_of_each(documents).collect()} == {None, 3}
