"""The classifier on texts that it has not seen, and priors of sparse and dense sites."""

from __future__ import annotations

import random

from storelens.llm.quality import good_documents, posteriors


def test_held_out_documents(spark):
    rng = random.Random(2)
    words = [f"word{k}" for k in range(300)]
    rows, labels = [], []
    for doc in range(900):
        text, kind = rng.choices(words, k=60), doc % 6
        if kind == 0:
            text = [f"{w}%%%" for w in text]
        if kind == 1:
            text[rng.randrange(60)] = "nastyword"
        rows.append((doc, " ".join(text), None if doc % 50 == 0 else f"site{doc % 3}", "en", 0))
        labels.append((doc, int(kind != 0), int(kind == 1)))
    rows += [(1000, None, "rare", None, 0), (1001, "", "rare", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, quality int")
    table = spark.createDataFrame(labels[:600] + [(5, None, 1)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in good_documents(docs, table).collect()}
    assert {d for d in kept if 600 <= d < 900} == {d for d in range(600, 900) if d % 6 > 1}
    assert good_documents(docs.limit(0), table).count() == 0
    assert good_documents(docs, table.limit(0)).count() in (0, len(rows))


def test_sparse_sections_lean_on_their_site(spark):
    odds = [(k, "bad", "large", -2.0, -3.0) for k in range(200)] + [(k, "good", "large", 2.0, -3.0) for k in range(200, 400)]
    odds += [(500, "bad", "new", 0.0, -3.0), (501, "good", "new", 0.0, -3.0)]
    evidence = spark.createDataFrame(odds, "doc_id long, site string, section string, quality double, toxic double")
    got = {r.doc_id: r.quality for r in posteriors(evidence).collect()}
    assert got[500] < 0.5 < got[501]
