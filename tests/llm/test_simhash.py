"""Near-duplicate search by fingerprints against comparing every pair."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from storelens.llm import simhash


def slow_fingerprint(text: str | None) -> int:
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    for space in "\t\n\v\f\r":
        lowered = lowered.replace(space, " ")
    words = [w for w in lowered.split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def slow_components(marks: dict[int, int], distance: int) -> dict[int, int]:
    own = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for i in marks:
            for j in marks:
                if (marks[i] ^ marks[j]).bit_count() <= distance and own[j] < own[i]:
                    own[i], changed = own[j], True
    return own


@pytest.mark.parametrize("text", [None, "", " \n", "One", "a b c d e", "Été ÉTÉ x y z\x1cw a\tb\vc", "w " * 70_000])
def test_fingerprint_follows_its_definition(text):
    assert simhash.fingerprint(None if text is None else text.encode()) % 2**64 == slow_fingerprint(text)


def test_groups_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(50)]
    rows = [(0, None, 1), (1, "", 1), (2, " ", 1), (3, "solo", 1), (4, "Solo", 1)]
    for doc in range(5, 90):
        if doc % 3 and doc > 10:
            changed = rows[doc - 1 - doc % 2][1].split()
            changed[int(rng.integers(len(changed)))] = "new"
            rows.append((doc, " ".join(changed), 2))
        else:
            rows.append((doc, " ".join(rng.choice(words, 150)), 3))
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    marks = {doc: slow_fingerprint(text) for doc, text, _ in rows}
    expected = slow_components(marks, 4)
    assert got == {doc: (marks[doc], expected[doc]) for doc in marks}
    assert len(set(expected.values())) < len(rows) - 20


@pytest.mark.parametrize("bucket_rows", [3, 4096])
def test_large_buckets_are_split_without_losing_links(spark, bucket_rows):
    rng = np.random.default_rng(8)
    values = {0}
    for _ in range(150):
        values.add(int(rng.choice(list(values))) ^ sum({1 << int(b) for b in rng.integers(0, 63, 4)}))
    marks = dict(enumerate(sorted(values)))
    table = spark.createDataFrame([(v, i) for i, v in marks.items()], "fingerprint long, doc_id long")
    groups = simhash.connected_components(simhash.fingerprint_links(table, 3, bucket_rows))
    got = {i: i for i in marks} | {r.node: r.component for r in groups.collect()}
    assert got == slow_components(marks, 3)


def test_every_plan_covers_the_distance():
    rng = np.random.default_rng(2)
    bits = (rng.random((500, 64)) < 0.4).astype(int)
    for rows in (10, 10**6, 10**10):
        plan = simhash.plan_search(rows, bits.T @ bits * rows // 500, 4)
        used = [b for group, _ in plan for b in group]
        assert len(used) == len(set(used))
        assert sum(t + 1 for _, t in plan) == 5


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_null_and_repeated_ids(spark):
    text = " ".join(f"w{k}" for k in range(40))
    rows = [(None, text), (3, text), (5, text), (5, "quite another text"), (None, "one more text, without any id")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 3), (3, 3), (5, 3), (5, 5)]
