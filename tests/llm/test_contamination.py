"""Benchmark passages in texts, whole and with substitutions."""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import functions as F

from storelens.llm import contamination
from storelens.llm.contamination import find_contamination


def test_passages_are_found_and_clean_texts_left_alone(spark):
    item = [f"w{k}" for k in range(30)]
    changed = [w if k % 11 else "other" for k, w in enumerate(item)]
    noise = " ".join(f"n{k}" for k in range(500))
    texts = {
        1: " ".join(item), 2: f"{noise} {' '.join(item).upper()}! {noise}", 3: f"{noise}, {' '.join(changed)}", 4: " ".join(item[10:24]),
        5: noise, 6: " ".join(item[:9]), 7: " ".join(item[::2]), 8: None, 9: "", 10: " ".join(reversed(item)), 11: f"x {' '.join(item[17:])} {noise}",
    }
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()] + [(1, texts[1], 1)], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(item)), (9, None), (10, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_contamination(docs, items).collect()}
    assert found == {(k, item_id) for k in (1, 2, 3, 4, 11) for item_id in (7, 8)}
    assert find_contamination(docs, items.limit(0)).count() == find_contamination(docs.limit(0), items).count() == 0


def test_passages_with_any_two_changed_words_are_found(spark):
    item = [f"w{k}" for k in range(13)]
    texts = []
    for changed in combinations(range(13), 2):
        passage = " ".join("other" if k in changed else w for k, w in enumerate(item))
        texts += [f"{'before ' * lead}{passage}{' after' * trail}" for lead in (0, 1, 20, 21) for trail in (0, 5)]
    texts.append(" ".join("other" if k in (2, 6, 9) else w for k, w in enumerate(item)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert {r.doc_id for r in find_contamination(docs, items).collect()} == set(range(len(texts) - 1))


def test_every_changed_passage_is_found_at_other_lengths_and_shares(spark):
    for length, similarity, changes in ((8, 0.7, 2), (15, 0.8, 3)):
        item = [f"w{k}" for k in range(length)]
        texts = [" ".join("other" if k in changed else w for k, w in enumerate(item)) for changed in combinations(range(length), changes)]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
        assert find_contamination(docs, items, length, similarity).count() == len(texts)


def test_passages_anywhere_in_long_texts_equal_brute_force(spark):
    rng = random.Random(6)
    items = {k: [f"w{rng.randrange(400)}" for _ in range(rng.choice([13, 20, 45]))] for k in range(12)}
    texts = {}
    for doc in range(150):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(400))]
        own = list(rng.choice(list(items.values())))
        for _ in range(rng.randrange(5)):
            own[rng.randrange(len(own))] = "other"
        at = rng.randrange(len(words) + 1)
        texts[doc] = words[:at] + own + words[at:]

    def alike(text, item):
        equal = lambda a, b: sum(x == y for x, y in zip(text[a : a + 13], item[b : b + 13], strict=True))
        return any(equal(a, b) >= 0.8 * 13 for a in range(len(text) - 12) for b in range(len(item) - 12) if {text[a + k] == item[b + k] for k in range(3)} != {False})  # two changes leave one of three words

    expected = {(d, i) for d, text in texts.items() for i, item in items.items() if alike(text, item)}
    docs = spark.createDataFrame([(d, " ".join(t)) for d, t in texts.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_contamination(docs, benchmark).collect()} == expected and len(expected) > 50


def test_a_text_of_a_million_words(spark):
    item = " ".join(f"w{k}" for k in range(20))
    long = spark.createDataFrame([(1, "some words " * 500_000 + item)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [tuple(r) for r in find_contamination(long, benchmark).collect()] == [(1, 1, 20)]


def test_large_benchmarks_shuffle_only_words_near_a_window(spark, monkeypatch):
    item = [f"w{k}" for k in range(40)]
    noise = [f"n{k}" for k in range(20_000)]
    texts = [noise + item, item + noise, noise[:5] + item[9:30], item[3:16], noise]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    expected = sorted(find_contamination(docs, items).collect())
    widths = []
    join = type(docs).join

    def measured(left, right, *how):
        if "words" in left.columns:
            widths.append(left.select(F.max(F.size("words"))).first()[0])
        return join(left, right, *how)

    monkeypatch.setattr(contamination, "BROADCAST_WINDOWS", 0)
    monkeypatch.setattr(type(docs), "join", measured)
    assert sorted(find_contamination(docs, items).collect()) == expected and len(expected) == 4
    assert widths and max(widths) < 100
