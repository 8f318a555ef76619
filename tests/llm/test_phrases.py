"""Collocations against counting every phrase of every text one by one."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from storelens.llm import phrases
from storelens.llm.phrases import collocations


def expected(rows, longest, least, share, first):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        rest = []
        for p, a in candidates.items():
            inside = lambda q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))
            if any(100 * b >= share * a and inside(q) for q, b in candidates.items()):
                continue
            score, k = min((10**6 * a * a // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
            rest.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        found += [
            (lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
            for rank, (score, a, phrase, left, right) in enumerate(sorted(rest)[:first], 1)
        ]
    return sorted(found)


@pytest.mark.parametrize(("longest", "chunk_words"), [(3, 2), (3, 64), (4, 5), (2, 1)])
def test_equals_counting_one_by_one(spark, longest, chunk_words):
    rng = random.Random(longest)
    vocabulary = ["a", "B", "É", "é", "of", "the", "The", "a b", "\x00", "𝄞x", "-", "word"]
    marks = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", " ; "]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice(marks) for _ in range(n))
    repeated = text(90)
    rows = [(text(rng.randrange(80)), rng.choice(["en", "fr", None])) for _ in range(60)]
    rows += [(repeated + text(3), "en")] * 12 + [("x " * 500, "en"), ("", "en"), (None, "fr"), (" \t.,", "fr"), ("one word", "xx"), (text(4000), "long")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, times int").repartition(5)
    got = collocations(table, longest, 5, 50, 40, chunk_words)
    assert sorted(map(tuple, got.collect())) == expected(rows, longest, 5, 50, 40)


def test_no_phrases(spark):
    table = spark.createDataFrame([(None, None), ("one two", "en")], "text string, lang string")
    assert collocations(table).count() == 0
    assert collocations(table.limit(0)).count() == 0


def test_large_counts_stay_exact(spark, monkeypatch):
    """Products of counts may pass 64 bits."""
    rows = [("en", "", 0, 9 * 10**12), ("en", "a", 1, 3 * 10**12 + 1), ("en", "b", 1, 2 * 10**12 + 1), ("en", "a b", 2, 2 * 10**12 - 1)]
    counts = spark.createDataFrame(rows, "lang string, phrase string, words int, times long")
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *_: counts)
    (row,) = collocations(counts).collect()
    assert row.score == 10**6 * row.a * row.a // (row.l * row.r)
