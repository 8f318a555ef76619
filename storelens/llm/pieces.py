"""SentencePiece BPE encoding by vectorised merge rounds, and decoding.

Texts are cut into words that no piece can cross. The words not met before are
laid out as one flat array of symbols; every round finds the best pair of each
word, merges it in all words at once and closes the gaps, until no pair is
left in the vocabulary. The ids equal those of the sentencepiece library.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

SPACE = "▁"
NORMAL, USER_DEFINED = 1, 4
NO_PAIR = np.iinfo(np.int32).max
#: Memory for the ids of words after which a task starts afresh, and what a word takes besides its letters and ids.
REMEMBERED_BYTES, WORD_BYTES = 128 << 20, 200
#: Symbols that are merged in one go.
SYMBOLS_AT_ONCE = 1 << 20


class PieceEncoder:
    """Encodes texts with a SentencePiece BPE model that has byte fallback and no normalisation."""

    def __init__(self, model_file: str):
        model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as file:
            model.ParseFromString(file.read())
        rules = model.normalizer_spec
        scores = {p.piece: p.score for p in model.pieces if p.type == NORMAL}
        if (
            rules.precompiled_charsmap
            or rules.remove_extra_whitespaces
            or not (rules.add_dummy_prefix and rules.escape_whitespaces and model.trainer_spec.byte_fallback)
            or any(p.type == USER_DEFINED for p in model.pieces)
            or any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in scores)
        ):
            raise ValueError(f"{model_file} has rules that this encoder does not know")
        ids = {p.piece: k for k, p in enumerate(model.pieces)}
        self.first_byte = ids["<0x00>"]
        self.n_pieces = len(ids)
        self.symbol_of = np.arange(0x110000) + self.n_pieces  # a character without a piece stands for itself
        for piece in scores:
            if len(piece) == 1:
                self.symbol_of[ord(piece)] = ids[piece]
        symbol = lambda text: ids[text] if text in scores else self.n_pieces + ord(text) if len(text) == 1 else None
        order = {s: k for k, s in enumerate(sorted(set(scores.values()), reverse=True))}
        shared = Counter(scores.values())
        pairs = []
        careful = np.zeros(self.n_pieces, bool)
        for piece, score in scores.items():
            for cut in range(1, len(piece)):
                left, right = piece[:cut], piece[cut:]
                for part in (left, right):
                    if part in scores and scores[part] <= score:
                        careful[ids[part]] = True
                if (a := symbol(left)) is not None and (b := symbol(right)) is not None:
                    pairs.append((a << 32 | b, order[score], ids[piece]))
            careful[ids[piece]] |= shared[score] > 1
        #: Pieces that may at once merge into a better one: of these, only the leftmost is made in a round.
        self.careful = careful
        self.pair, self.rank, self.made = np.array(sorted(pairs), np.int64).T.copy()
        #: Whether some pair falls into a slot; most pairs that no piece holds are told apart by this alone.
        self.likely = np.zeros(1 << 22, bool)
        self.likely[_slot(self.pair)] = True
        #: Whether two characters may stand side by side in a piece. No merge crosses a place where they cannot.
        self.beside = np.zeros(1 << 22, bool)
        self.beside[_slot(np.array(sorted({ord(a) << 32 | ord(b) for p in scores for a, b in pairwise(p)}), np.int64))] = True
        self.known: dict[str, bytes] = {}
        self.size = 0

    def _rank(self, at: np.ndarray, symbols: np.ndarray, word: np.ndarray, rank: np.ndarray, made: np.ndarray) -> None:
        """Set the rank of the pairs that start at ``at``, and the pieces they make."""
        rank[at] = NO_PAIR
        at = at[at < len(symbols) - 1]
        pairs = symbols[at] << 32 | symbols[at + 1]
        likely = np.flatnonzero(self.likely[_slot(pairs)] & (word[at] == word[at + 1]))
        at, pairs = at[likely], pairs[likely]
        entry = np.minimum(np.searchsorted(self.pair, pairs), len(self.pair) - 1)
        there = np.flatnonzero(self.pair[entry] == pairs)
        rank[at[there]], made[at[there]] = self.rank[entry[there]], self.made[entry[there]]

    def merge(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as 32-bit integers; a word is taken to follow a space."""
        text = SPACE + SPACE.join(words)
        letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        symbols = self.symbol_of[letters]
        whole = np.repeat(np.arange(len(words)), [len(w) + 1 for w in words])
        begins = np.ones(len(letters), bool)
        begins[1:] = (whole[1:] != whole[:-1]) | ~self.beside[_slot(letters[:-1] << 32 | letters[1:])]
        whole, word = whole[begins], np.cumsum(begins) - 1  # from here on, parts of words are merged on their own
        rank, made = np.empty(len(symbols), np.int64), np.zeros(len(symbols), np.int64)
        self._rank(np.arange(len(symbols)), symbols, word, rank, made)
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lengths = np.diff(np.append(starts, len(word)))
            best = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            going = best < NO_PAIR
            done.append((word[~going], symbols[~going]))
            hits = np.flatnonzero((rank == best) & going)
            # Of equal pairs in a row (a a a), every second one overlaps its predecessor.
            run = np.flatnonzero(np.diff(hits, prepend=-2) != 1)
            place = np.arange(len(hits)) - np.repeat(run, np.diff(np.append(run, len(hits))))
            leftmost = np.diff(word[hits], prepend=-1) != 0
            hits = hits[np.where(self.careful[made[hits]], leftmost, place % 2 == 0)]
            symbols[hits] = made[hits]
            going[hits + 1] = False
            left = np.cumsum(going)[hits] - 1
            symbols, word, rank, made = symbols[going], word[going], rank[going], made[going]
            self._rank(np.concatenate([left, left[left > 0] - 1]), symbols, word, rank, made)
        word, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        return self._with_bytes(whole[word[order]], symbols[order], len(words))

    def _with_bytes(self, word: np.ndarray, symbols: np.ndarray, words: int) -> list[bytes]:
        """Cut the symbols by word, characters without a piece replaced by their UTF-8 bytes."""
        alone = np.flatnonzero(symbols >= self.n_pieces)
        if len(alone):
            octets = [chr(s - self.n_pieces).encode("utf-8", "surrogatepass") for s in symbols[alone].tolist()]
            times = np.ones(len(symbols), np.int64)
            times[alone] = [len(o) for o in octets]
            filled = np.repeat(symbols >= self.n_pieces, times)
            word, symbols = np.repeat(word, times), np.repeat(symbols, times)
            symbols[filled] = np.frombuffer(b"".join(octets), np.uint8).astype(np.int64) + self.first_byte
        ends = 4 * np.searchsorted(word, np.arange(words + 1))
        ids = symbols.astype("<i4").tobytes()
        return [ids[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as 32-bit little-endian integers; an empty text has none."""
        if not text:
            return b""
        if text[0] == " " or "  " in text or SPACE in text:
            words = [w[1:] for w in re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE))]
        else:
            words = text.split(" ")
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            self._remember(set(words))
            return b"".join(map(self.known.__getitem__, words))

    def learn(self, texts: Iterable[str]) -> None:
        """Merge the new words of many texts together, which is faster than text by text."""
        self._remember({w for t in texts if SPACE not in t for w in t.split(" ")})

    def _remember(self, words: set[str]) -> None:
        if self.size > REMEMBERED_BYTES:
            self.known.clear()
            self.size = 0
        for some in _by_length(list(words - self.known.keys()), SYMBOLS_AT_ONCE):
            ids = self.merge(some)
            self.known.update(zip(some, ids, strict=True))
            self.size += sum(map(len, ids)) + 4 * sum(map(len, some)) + WORD_BYTES * len(some)


def _slot(pairs: np.ndarray) -> np.ndarray:
    return (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)


def _by_length(words: list[str], most: int) -> Iterator[list[str]]:
    """Cut a list of words where the characters so far exceed ``most``."""
    some, length = [], 0
    for word in words:
        some.append(word)
        length += len(word) + 1
        if length >= most:
            yield some
            some, length = [], 0
    if some:
        yield some


@lru_cache(maxsize=2)
def _encoder(model_file: str) -> PieceEncoder:
    return PieceEncoder(model_file)


@lru_cache(maxsize=2)
def _decoder(model_file: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_file)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` (an array of ints) of every document's whole text.

    A null text counts as empty and has no ids. Rows keep their number; other
    columns are ignored. ``model_file`` must lie at that path on all executors.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model_file)
        for batch in batches:
            for some in _slices(batch):
                texts = some.column(1).to_pylist()
                encoder.learn(texts)
                ids = [encoder.encode(text) for text in texts]
                ends = np.cumsum([0, *map(len, ids)]) // 4
                flat = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)
                yield pa.RecordBatch.from_arrays([some.column(0), lists], ["doc_id", "ids"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(encoded, "doc_id long, ids array<int>")


def _slices(batch: pa.RecordBatch, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into parts of about ``most`` bytes, so that the ids of one part fit in memory."""
    step = max(1, int(batch.num_rows * most / max(batch.nbytes, 1)))
    for start in range(0, batch.num_rows, step):
        yield batch.slice(start, step)


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``text``, decoded by the sentencepiece library, to rows with ``doc_id`` and ``ids``."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _decoder(model_file)
        for batch in batches:
            for some in _slices(batch):
                texts = pa.array([library.decode(ids.as_py() or []) for ids in some.column(1)], pa.string())
                yield pa.RecordBatch.from_arrays([*some.columns, texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids array<int>, text string")


def piece_digests(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = decode_documents(encode_documents(docs, model_file), model_file)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`piece_digests` of the ``documents`` table."""
    return piece_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"))
