"""The vectorised encoder against the sentencepiece library."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from storelens.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = [
    "", " ", "  ", "   a", "a  b ", "▁", "a▁b", "\n\n", "a\n b\t", "aaaaaaaaaaa", "=" * 301, " " * 77 + "x" + " " * 9,
    "<s> [INST] </s><0x41>", "\x00", "Ünïcödé ñ 漢字かな 🙂🙂", "the" * 99, "started" * 20, "é‍", "1234567,89.0",
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def encoder():
    return pieces.PieceEncoder(MODEL)


def test_odd_texts(library, encoder):
    for text in ODD:
        assert np.frombuffer(encoder.encode(text), "<i4").tolist() == library.encode(text), text


def test_random_texts(library, encoder):
    rng = random.Random(3)
    vocabulary = [library.id_to_piece(i).replace("▁", " ") for i in range(259, 32_000)]
    for _ in range(1000):
        text = "".join(rng.choice([*rng.choices(vocabulary, k=3), "a", " ", "é"]) for _ in range(rng.randrange(30)))
        assert np.frombuffer(encoder.encode(text), "<i4").tolist() == library.encode(text), text


def test_long_texts_without_spaces(library, encoder):
    rng = random.Random(4)
    for letters, n in (("abcdefghijklmnopqrstuvwxyz", 300_000), ([chr(c) for c in range(0x4E00, 0x9000)], 1_000_000), ("a", 100_000)):
        text = "".join(rng.choices(letters, k=n))
        assert np.frombuffer(encoder.encode(text), "<i4").tolist() == library.encode(text)


def test_memory_for_words_is_bounded(library, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED_BYTES", 3000)
    encoder = pieces.PieceEncoder(MODEL)
    for k in range(40):
        text = f"often seen words, number {k} and {'long' * k} once"
        assert np.frombuffer(encoder.encode(text), "<i4").tolist() == library.encode(text)
    assert len(encoder.known) < 40


def test_every_document_has_its_row(spark, library):
    rows = [(k, text, -1) for k, text in enumerate([*ODD, None, "twice", "twice"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = {r.doc_id: r for r in pieces.piece_digests(docs, MODEL).collect()}
    for doc, text, _ in rows:
        ids = library.encode(text or "")
        assert got[doc].n_tokens == len(ids)
        assert got[doc].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert got[doc].decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    assert len(got) == len(rows)
    assert pieces.piece_digests(docs.limit(0), MODEL).count() == 0
