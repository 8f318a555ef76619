"""Token files against the tokenizers library, whole and document by document."""

from __future__ import annotations

import io
import os
import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from tokenizers import Tokenizer

from storelens.llm import token_files

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", " ", "  ", "a  b", "a \n b", "\n \n", " \t z", "a\0 b c", "<|endoftext|> a", "x<|endoftext|>", "a, b. c.\nD", "don't I'll", "漢" * 5000, "é à  ü 漢字 🙂", "a\x1c b", "it's 's", "x" * 3000, "ab " * 9000]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(FILE)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_words_alone_give_the_ids_of_whole_texts(library):
    found = token_files.WordEncoder(FILE).encode(ODD)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [library(text) for text in ODD]


def test_any_neighbours_give_the_ids_of_whole_texts(library):
    rng = random.Random(5)
    pieces = ["a", "th", "The", "'", "'s", "'ll", " ", " ", " ", " x", "\n", "\n\n", "\t", "\r\n", ".", "!", "$$", "5", "707", "é", "漢", "\xa0", "…", "\x1c", "🙂", "²"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(5000)]
    found = token_files.WordEncoder(FILE).encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [library(text) for text in texts]


def test_words_are_learnt_once_whatever_stands_beside_them(library):
    words = ["".join(letters) for letters in product("abcde", repeat=2)]
    texts = [f"so {a}.\n{b}, {a}$" for a in words for b in words]
    encoder = token_files.WordEncoder(FILE)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [library(text) for text in texts]
    assert len(encoder.known) < 3 * len(words)


def test_words_outlive_a_generation(library, monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED_BYTES", 2000)
    encoder = token_files.WordEncoder(FILE)
    for k in range(30):
        texts = [f"often seen words, and number {k} once", f"x{k} y{k % 7}"]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [library(text) for text in texts]
    assert len(encoder.known) + len(encoder.before) < 60


def test_documents_are_read_alone():
    rng = np.random.default_rng(1)
    docs = [rng.choice([5, 6, 7, 40_000], size=n, p=[0.5, 0.3, 0.1, 0.1]).astype("<u4") for n in (0, 1, 70_000, 3, 0, 200_000)]
    file = io.BytesIO()
    token_files.write_file(file, list(range(6)), [d.tobytes() for d in docs])
    assert len(file.getvalue()) < sum(map(len, docs))
    file.seek(0)
    stored = token_files.TokenFile(file)
    assert len(stored.grammar.lengths) > 40_001
    for k in (5, 3, 0, 2, 4, 1):
        assert stored.read(k).tolist() == docs[k].tolist()


@pytest.mark.parametrize("ids", [[], [5], [5] * 1000, [1, 2, 3, 4] * 500, list(range(100)) * 40, None])
def test_grammar_leaves_no_frequent_pair(ids):
    if ids is None:
        ids = np.random.default_rng(2).zipf(1.3, 60_000) % 500
    ids = np.array(ids, "<u4")
    symbols, rules = token_files.compress(ids)
    first = token_files.first_free(ids)
    assert token_files.Grammar(first, rules).expand(symbols).tolist() == ids.tolist()
    assert len(np.unique(rules, axis=0)) == len(rules)
    uses, last = Counter(), None
    for pair in pairwise(symbols.tolist()):
        last = pair if pair != last else None  # in a run of equal symbols every second pair overlaps
        uses[pair] += last is not None
    assert max(uses.values(), default=0) < token_files.LEAST_USES


def test_files_follow_document_order(spark, scratch, library):
    rows = [(k * 7 % 100, text, k) for k, text in enumerate([*ODD, None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    listed = token_files.write_token_files(docs, f"{scratch}/files", FILE, file_ids=100)
    assert listed.count() > 1
    start = 0
    got = {r.doc_id: r for r in token_files.read_token_files(listed, f"{scratch}/files").collect()}
    assert len(got) == len(rows)
    for doc, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*library(text or ""), 2], "<u4")
        assert (got[doc].start, got[doc].n_tokens, got[doc].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    empty = token_files.write_token_files(docs.limit(0), f"{scratch}/none", FILE)
    assert token_files.read_token_files(empty, f"{scratch}/none").count() == 0
