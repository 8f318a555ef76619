"""Groups of equal texts against grouping them in a dictionary."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from storelens.llm.exact_copies import exact_copies, sha256

SCHEMA = "doc_id long, text string, _metadata string, digest int, file string"


def normalised(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def check(found, rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[normalised(text)].append(doc_id)
    expected = [(i, max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids]
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found.collect()) == sorted(expected)


def stored(spark, path, rows):
    """Rows with more columns, named like those that the operator makes."""
    table = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA)
    table.repartition(3).write.mode("append").parquet(path)


TEXTS = ["Some Text", "some text", "SOME TEXT ", "É", "é", "é", "", None, "İstanbul", "istanbul", "K", "k", "long " * 300_000, "Long " * 300_000, "\x00"]


@pytest.mark.parametrize("weak", [False, True])
def test_equals_grouping_in_memory(spark, scratch, weak):
    """A weak digest, made for this test, gives unequal texts the same value."""
    rows = [(k, TEXTS[k % len(TEXTS)]) for k in range(40)] + [(100 + k, "hot") for k in range(200)]
    stored(spark, f"{scratch}/docs", rows)
    found = exact_copies(spark, f"{scratch}/docs", f"{scratch}/state", (lambda t: F.substr(sha256(t), F.lit(1), F.lit(0))) if weak else sha256)
    check(found, rows)
    if not weak:
        assert {bytes(r.digest) for r in found.collect()} == {hashlib.sha256(normalised(t).encode()).digest() for _, t in rows}


def test_later_runs_take_in_new_files(spark, scratch):
    first, second = [(1, "a"), (2, "B"), (3, "c")], [(4, "A"), (0, "b"), (5, "d")]
    stored(spark, f"{scratch}/docs", first)
    check(exact_copies(spark, f"{scratch}/docs", f"{scratch}/state"), first)
    stored(spark, f"{scratch}/docs", second)
    for _ in range(2):
        check(exact_copies(spark, f"{scratch}/docs", f"{scratch}/state", files_per_batch=1), first + second)


def test_one_row_stays_of_repeated_and_null_ids(spark, scratch):
    stored(spark, f"{scratch}/docs", [(7, "a"), (7, "A"), (None, "a"), (None, "b"), (None, "B")])
    found = exact_copies(spark, f"{scratch}/docs", f"{scratch}/state").collect()
    assert sorted((r.keep_id or 0, r.doc_id or 0, r.group_size) for r in found if r.kept) == [(0, 0, 2), (7, 7, 3)]
    assert len(found) == 5


def test_no_documents(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/docs")
    assert exact_copies(spark, f"{scratch}/docs", f"{scratch}/state").count() == 0
