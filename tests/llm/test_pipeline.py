"""The whole corpus pipeline over a few made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
from ledgerlens.sources.storage import fresh_path

WORDS = ("river stone paper window market seven bridge under light morning letter garden simple answer question number "
         "the of and a to in is that it was for on with as at by from this have are").split()


def test_clean_documents_reach_the_sequences(spark):
    rnd = random.Random(6)
    text = lambda: "\n".join(" ".join(rnd.choice(WORDS) for _ in range(15)) + f" {rnd.random()}." for _ in range(8))
    shared = "\n".join(text().split("\n")[:4])  # a passage of over 50 words
    rows = [(k, text(), "en") for k in range(80)] + [(80, f"{text()}\n{shared}", "en"), (81, f"{shared}\n{text()}", "en")]
    rows += [(90, rows[3][1], "en"), (91, "Сегодня утром мы пошли на рынок, чтобы купить свежий хлеб и овощи. " * 5, None),
             (92, None, "en"), (93, "", "en")]
    folder = fresh_path(spark, "pipeline-test")
    documents = spark.createDataFrame([(*r, "web", len(r[1] or "")) for r in rows],
                                      "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(40)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")

    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == set(range(82))
    lengths = {k: sum(r.length for r in packed if r.doc_id == k) for k in range(82)}
    assert lengths[81] < 0.75 * lengths[80]  # the passage stays in its first document only
