"""Quality, language, mixing, personal data and preference operators on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerlens.llm import disclosure, language, mixing, preferences, quality_ratio, topk_search

GOOD = "the of and a to in is that it was for on with as at by from this have are".split()
BAD = "$$ %% && zz## qq||".split()


@pytest.fixture(scope="module")
def documents(spark):
    rnd = random.Random(5)
    rows = [(k, " ".join(rnd.choice(BAD if k % 5 == 0 else GOOD) for _ in range(60)), k) for k in range(100)]
    rows += [(100, None, 0), (101, "", 0), (102, "the of and a to in is that it was " * 9, 0), rows[1]]
    return spark.createDataFrame(rows, "doc_id long, text string, bucket long").repartition(4)


def test_quality(spark, documents):
    trusted = documents.where("doc_id % 5 = 1 AND doc_id < 50").select("doc_id")
    got = {r.doc_id: r for r in quality_ratio.judge(documents, trusted).collect()}
    for r in documents.collect():
        text = r.text or ""
        words, own = re.findall(r"[^\x20\x09-\x0D]+", text), got[r.doc_id]
        windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        repeated = {k + j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(8)}
        assert (own.n_words, own.word_chars, own.n_symbols, own.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(repeated))
        assert own.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert own.kept == (not own.base_failed and r.doc_id % 5 != 0)
    assert quality_ratio.judge(documents.limit(0), trusted).count() == 0


def test_duplicate_lines(spark):
    text = "a\n\nb\n a\na\n\nb"
    counts = spark.createDataFrame([(text,)], "text string").select(quality_ratio.text_counts().alias("c")).first().c
    assert counts.n_dup_lines == 2


def test_mixing_meets_targets(documents):
    labelled = documents.selectExpr("doc_id", "CASE WHEN doc_id % 5 = 0 THEN 'bad' ELSE 'good' END AS domain").where(
        "doc_id < 60")
    rows = mixing.mixing_rates(documents, labelled, {"good": 0.9, "bad": 0.1}).collect()
    totals = sum(r.rate * r.n_tokens * np.array(r.membership) for r in rows)
    assert np.allclose(totals / totals.sum(), [0.9, 0.1], atol=0.01)
    assert all(r.rate >= 0 and abs(r.copies - r.rate) < 1 for r in rows)
    assert mixing.mixing_rates(documents.limit(0), labelled, {"good": 1.0}).count() == 0


def test_scarce_text_is_repeated_to_reach_its_share(documents):
    labelled = documents.where("doc_id < 60").selectExpr("doc_id", "CASE WHEN doc_id % 5 = 0 THEN 'bad' ELSE 'good' END AS domain")
    scarce = documents.where("doc_id < 100 AND (doc_id % 5 != 0 OR doc_id = 5)")
    rows = mixing.mixing_rates(scarce, labelled, {"good": 0.9, "bad": 0.1}, whole="good").collect()
    totals = sum(r.rate * r.n_tokens * np.array(r.membership) for r in rows)
    assert np.allclose(totals / totals.sum(), [0.9, 0.1], atol=0.01)
    rates = {r.doc_id: r.rate for r in rows}
    assert rates[5] > 5 and all(abs(rate - 1) < 0.05 for k, rate in rates.items() if k != 5)


def test_scarce_poor_text_costs_no_good_text(documents):
    labels = documents.selectExpr("doc_id", "CAST(doc_id % 5 != 0 AS INT) AS quality", "0 AS toxic")
    scarce = documents.where("doc_id < 100 AND (doc_id % 5 != 0 OR doc_id = 5)")
    assert {r.doc_id for r in mixing.mixed(scarce, labels).collect()} == {k for k in range(100) if k % 5 or k == 5}


def test_language(spark):
    rnd = random.Random(2)
    words = {"xx": ["bana", "nabo", "bobana", "anbo"], "yy": ["kite", "tiki", "ekit", "kekit"]}
    rows = [(k, " ".join(rnd.choice(words[w]) for _ in range(30)), w) for k, w in enumerate(["xx", "yy"] * 60)]
    rows += [(500, None, "xx"), (501, "12 - 34", "yy"), (502, "tiki kite", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(documents.where(~language.held_out()), sample=40, landmarks=12)
    got = {r.doc_id: r.lang_pred for r in language.identify(documents, model).collect()}
    assert got == {k: "und" if k in (500, 501) else w or "yy" for k, _, w in rows}
    assert {r.doc_id for r in language.in_known_language(documents).collect()} == set(got) - {500, 501}
    unlabelled = documents.drop("lang").selectExpr("*", "CAST(NULL AS STRING) AS lang")
    assert language.in_known_language(unlabelled).count() == documents.count()
    nothing = language.fit(documents.limit(0))
    assert {r.lang_pred for r in language.identify(documents, nothing).collect()} == {"und"}


def test_unknown_languages_are_dropped(spark):
    rnd = random.Random(4)
    words = {"en": GOOD, "es": "el la de que y en los se del las por un para con una su al lo como".split()}
    rows = [(k, " ".join(rnd.choice(words[w]) for _ in range(40)), w) for k, w in enumerate(["en", "es"] * 60)]
    foreign = ["Сегодня утром мы пошли на рынок, чтобы купить хлеб.", "今天早上我们去市场买了新鲜的蔬菜。",
               "Dziś rano poszliśmy na targ, żeby kupić świeże warzywa.", "qzxv wkjq zzpf vvkx jqgh"]
    documents = spark.createDataFrame(rows + [(200 + k, t, None) for k, t in enumerate(foreign)],
                                      "doc_id long, text string, lang string")
    assert {r.doc_id for r in language.in_known_language(documents).collect()} == set(range(120))


def test_rows_are_judged_apart_from_others_with_their_id(spark, documents):
    shared = "CASE WHEN doc_id < 20 THEN NULL WHEN doc_id < 40 THEN 20 ELSE doc_id END AS doc_id"
    rows = documents.where("doc_id < 100").selectExpr("doc_id AS row", shared, "text", "'xx' AS lang")
    empty = spark.createDataFrame([(200, None, "1 2", "xx"), (201, 20, "", "xx")], rows.schema)
    assert {r.row for r in language.in_known_language(rows.where("row % 5 != 0").union(empty)).collect()} == {
        k for k in range(100) if k % 5}
    # Labels by id: the rows from 40 on, where every fifth is toxic.
    labels = rows.where("row >= 40").selectExpr("doc_id", "1 AS quality", "CAST(row % 5 = 0 AS INT) AS toxic")
    assert {r.row for r in mixing.mixed(rows, labels).collect()} == {k for k in range(100) if k % 5}


def test_personal_spans():
    # Made-up addresses and numbers.
    text = "\u00e9 a@b.co, x@y 1.2.3.4 300.1.1.1, 4111 1111 1111 1111 or +1 (234) 567-8900"
    found = [(k, text[s:e]) for k, s, e in disclosure.personal_spans(text)]
    assert found == [("email", "a@b.co"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (234) 567-8900")]
    assert disclosure.personal_spans("1" * 200_000 + "a" * 200_000 + "@") == []


def test_revealing_terms_go(spark):
    # A made-up name that only ever stands beside one made-up address.
    rnd = random.Random(1)
    common = ["letter", "from", "office", "about", "meeting", "paper", "number", "today", "answer"]
    text = lambda: " ".join(rnd.choice(common) for _ in range(12))
    rows = [(k, f"{text()} Zebulon wrote {text()} z@mail.example {text()}" if k < 5 else text()) for k in range(60)]
    rows += [(60, None), (61, ""), (62, "z@mail.example")]
    rows = [(k, t and t.replace("wrote " + t.split("wrote ")[1].split(" z@")[0], "wrote") if k < 5 else t) for k, t in rows]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in disclosure.sanitise(documents).collect()}
    assert all("Zebulon" not in got[k] and "<email>" in got[k] and "@" not in got[k] for k in range(5))
    assert all(got[k] == t for k, t in rows if 5 <= k < 62)
    assert disclosure.sanitisation_spans(documents.limit(0)).count() == 0


def test_a_name_beside_an_address_seen_once_goes(spark):
    # A made-up name and address, far apart in one text.
    common = "letter from office about meeting paper number today answer " * 3
    rows = [(k, common) for k in range(80)] + [(80, f"Zebulon {common} z@mail.example")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in disclosure.sanitise(documents).collect()}
    assert got == dict(rows[:80]) | {80: f"<term> {common} <email>"}


def test_preferences(spark):
    # Made-up conversations.
    schema = "conv_id long, turn long, role string, text string"
    start = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", None)]
    chosen = spark.createDataFrame([*start, start[0], (1, 3, "assistant", "yes"), (2, 0, "user", "x"), (3, 0, "user", "x")], schema)
    rejected = spark.createDataFrame([*start, (1, 3, "assistant", "no"), (2, 0, "user", "x"), (None, 0, "user", "x")], schema)
    one, two = sorted(preferences.format_preferences(chosen, rejected).collect())
    assert one.n_shared == 3 and one.prompt.count("<|end|>") == 3
    assert [p.text for p in one.chosen if p.trained] == ["yes"] and [p.text for p in one.rejected if p.trained] == ["no"]
    assert (two.conv_id, two.n_shared, two.chosen, two.rejected) == (2, 1, [], [])


def test_top_matches(spark):
    rng = np.random.default_rng(3)
    for n, spread in ((3, 4), (900, 4), (900, 900)):
        vectors = rng.integers(-spread, spread, (n, 6))
        table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, values array<long>")
        got: dict[int, list] = {}
        for r in sorted(topk_search.top_matches(table, table.where("vec_id % 100 = 0"), 5).collect()):
            got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        for q in range(0, n, 100):
            score = vectors @ vectors[q]
            assert got[q] == [(k, score[k]) for k in np.lexsort((np.arange(n), -score)) if k != q][:5]


def test_bounds_leave_few_vectors_for_the_final_scores():
    rng = np.random.default_rng(8)
    vectors = np.floor(rng.normal(size=(4000, 64)) * 8).astype(np.float32)
    queries, own = vectors[::200], np.arange(0, 4000, 200)[:, None] == np.arange(4000)
    left = topk_search.still_possible(queries, vectors, own, 20)
    scores = np.where(own, -np.inf, queries @ vectors.T)
    assert left.mean() < 0.1
    assert left[scores >= np.sort(scores, axis=1)[:, -20][:, None]].all()


def test_vectors_with_gaps_are_left_out(spark):
    rows = [(1, [0.5, -0.01]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert [(r.vec_id, r["values"]) for r in topk_search.whole_numbers(table).collect()] == [(1, [32, -1])]
