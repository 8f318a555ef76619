"""Token ids of documents in compressed binary files from which any document can be read alone.

Ids are compressed by a grammar (Re-Pair): pairs of symbols that occur often are
replaced by a new symbol again and again. A file holds the rules, how many ids
each symbol stands for, and the remaining symbols in blocks.
"""

from __future__ import annotations

import gc
import json
import os
import string
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storelens.llm.storage import file_system, new_folder, written

END_ID = 2
#: Ids after which a task begins a further file.
FILE_IDS = 1 << 22
#: Uses that a rule needs at least.
LEAST_USES = 32
SLOTS_BITS = 20
PLACES_AT_ONCE = 1 << 18
BLOCK_SYMBOLS = 1 << 16
#: Memory for the ids of words after which a task begins a new generation, and what a word takes besides its letters.
REMEMBERED_BYTES, WORD_BYTES = 96 << 20, 200
#: How byte-level tokenizers split a text, and the letter that stands for each byte: itself, or another if it cannot be printed.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
BYTE_LETTERS = np.arange(256, dtype="<u4")
BYTE_LETTERS[[b for b in range(256) if not chr(b).isprintable() or b == 32]] = np.arange(256, 324)
#: Bytes that no text has in UTF-8. They stand between words, and between the parts of a word, when the model gets many words at once.
WORD_GAP, PART_GAP = b"\xff", b"\xfe"
WORDS_AT_ONCE = 512


def _borders(before: bytes, behind: bytes) -> np.ndarray:
    """For each pair of neighbouring bytes, as one number: whether it is one of ``before`` with one of ``behind``."""
    found = np.zeros((256, 256), bool)
    found[np.ix_(list(before), list(behind))] = True
    return found.ravel()


#: Where parts end for certain: before a space, and where the kind of character changes. Only ASCII counts, as other characters can
#: be letters or white space, and an apostrophe can belong to the letters behind it; what is left is split later.
LETTERS, DIGITS, BREAKS = string.ascii_letters.encode(), string.digits.encode(), b"\t\n\v\f\r"
SIGNS = string.punctuation.replace("'", "").encode()
ENDS = (
    _borders(bytes(range(256)), b" ") | _borders(LETTERS, DIGITS + SIGNS + BREAKS + b"'") | _borders(DIGITS, LETTERS + SIGNS + BREAKS + b"'")
    | _borders(SIGNS, LETTERS + DIGITS + BREAKS) | _borders(b"'", BREAKS)
)
#: Only after a single line break, since the last one of several is a part of its own.
AFTER_BREAK = _borders(BREAKS, LETTERS + DIGITS + SIGNS + b"'")


def _word_places(octets: np.ndarray) -> np.ndarray:
    """For each byte of texts in UTF-8, and for their end, whether a word begins there."""
    pairs = octets[:-1].astype(np.uint16) << 8 | octets[1:]
    found = np.zeros(len(octets) + 1, bool)
    found[1:-1] = ENDS[pairs]
    found[2:-1] |= ENDS[pairs[:-1]] & AFTER_BREAK[pairs[1:]]
    return found


def _parted(word: str) -> bytes:
    """The word in UTF-8, with gaps where the tokenizer splits it."""
    letters = word[1:] if word[:1] == " " else word
    if letters.isalpha():
        return word.encode()
    return PART_GAP.join([part.encode() for part in SPLIT.findall(word)])


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places ``start``, ``start + 1`` and so on of each stretch, one stretch after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


class WordEncoder:
    """Encodes texts word by word with a tokenizer of the tokenizers library, remembering the ids of words.

    With byte-level pre-tokenisation no token crosses from a word to the space
    before the next one. Only where a space neighbours other white space on both sides do
    tokens depend on more than one word; such texts are encoded whole, and
    so are all texts of other tokenizers.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        rules = json.loads(self.tokenizer.to_str())
        splitter, model = rules["pre_tokenizer"] or {}, rules["model"]
        gaps = [chr(BYTE_LETTERS[gap[0]]) for gap in (WORD_GAP, PART_GAP)]
        self.by_word = (
            splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter["add_prefix_space"]
            and rules["normalizer"] is None and not rules["truncation"] and not rules["padding"] and model["type"] == "BPE"
            and not any(map(model.get, ("dropout", "ignore_merges", "continuing_subword_prefix", "end_of_word_suffix")))
            # A gap is a token that never joins others.
            and all(gap in model["vocab"] and sum(gap in token for token in model["vocab"]) == 1 for gap in gaps)
        )
        self.word_gap, self.part_gap = (model["vocab"][gap] for gap in gaps) if self.by_word else (None, None)
        self.model = self.tokenizer.model
        #: Ids by word; None where they depend on the next word. Words of the last generation move on when they are met again.
        self.known: dict[str, bytes | None] = {}
        self.before: dict[str, bytes | None] = {}
        self.size = 0

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _merge(self, words: list[str]) -> Iterator[bytes]:
        """The ids of words from the library's model, which gets many words at a time."""
        for k in range(0, len(words), WORDS_AT_ONCE):
            octets = WORD_GAP.join([*map(_parted, words[k : k + WORDS_AT_ONCE]), b""])
            letters = BYTE_LETTERS[np.frombuffer(octets, np.uint8)].tobytes().decode("utf-32-le")
            ids = np.array([token.id for token in self.model.tokenize(letters)], "<u4")
            ids = ids[ids != self.part_gap]
            ends, flat = (4 * np.flatnonzero(ids == self.word_gap)).tolist(), ids.tobytes()
            yield from [flat[a:b] for a, b in zip([0, *[end + 4 for end in ends]], ends, strict=False)]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of all ``words``, which differ."""
        if self.size > REMEMBERED_BYTES:
            self.before, self.known, self.size = self.known, {}, 0
        new = [w for w in words if w not in self.known]
        self.size += sum(map(len, new)) + WORD_BYTES * len(new)
        if self.before:
            self.known.update((w, self.before[w]) for w in new if w in self.before)
            new = [w for w in new if w not in self.before]
        if unsure := {w for w in new if w[:2].isspace() and w[0] == " "}:
            self.known.update(dict.fromkeys(unsure))
            new = [w for w in new if w not in unsure]
        self.known.update(zip(new, self._merge(new), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit little-endian integers."""
        # Many words are held for a moment; looking for cycles among them finds nothing and takes an eighth of the time.
        collecting = gc.isenabled()
        gc.disable()
        try:
            return self._encode(texts)
        finally:
            if collecting:
                gc.enable()

    def _encode(self, texts: list[str]) -> list[bytes]:
        whole = np.array([not self.by_word or "\0" in t or any(map(t.__contains__, self.special)) for t in texts], bool)
        octets = [b"" if w else t.encode() for t, w in zip(texts, whole.tolist(), strict=True)]
        text_at, data = np.cumsum([0, *map(len, octets)]), b"".join(octets)
        begins = _word_places(np.frombuffer(data, np.uint8))
        begins[text_at] = True
        places = np.flatnonzero(begins)
        first_word = np.searchsorted(places, text_at)
        coded = pa.LargeStringArray.from_buffers(len(places) - 1, pa.py_buffer(places), pa.py_buffer(data)).dictionary_encode()
        word_at, distinct = coded.indices.to_numpy(), coded.dictionary
        # One long string is far faster to hand over than many short ones.
        joined = pc.binary_join(pa.LargeListArray.from_arrays([0, len(distinct)], distinct), pa.scalar("\0", pa.large_string()))
        words = joined[0].as_py().split("\0")[: len(distinct)]
        self._learn(words)
        known = list(map(self.known.__getitem__, words))
        # A word without ids of its own needs the whole text.
        open_at = np.flatnonzero(np.array([ids is None for ids in known], bool)[word_at])
        whole[np.searchsorted(first_word, open_at, "right") - 1] = True
        sizes = np.array([len(ids or b"") // 4 for ids in known], np.int64)
        lengths = sizes[word_at]
        flat = np.frombuffer(b"".join(filter(None, known)), "<u4")[_spread((np.cumsum(sizes) - sizes)[word_at], lengths)].tobytes()
        ends = (4 * np.append(0, np.cumsum(lengths))[first_word]).tolist()
        return [self._whole(t) if w else flat[a:b] for t, w, (a, b) in zip(texts, whole.tolist(), pairwise(ends), strict=True)]


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def first_free(ids: np.ndarray) -> int:
    """The smallest number above all ids."""
    return int(ids.max()) + 1 if len(ids) else 0


def _slot(pairs: np.ndarray) -> np.ndarray:
    return ((pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOTS_BITS)).view(np.int64)


def _crowded(symbols: np.ndarray, after: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Those of the places ``at`` whose pair shares a slot with so many that it can be frequent; most rare pairs need no sorting."""
    blocks = [at[k : k + PLACES_AT_ONCE] for k in range(0, len(at), PLACES_AT_ONCE)]
    slots = [_slot(symbols[own] << 32 | symbols[after[own]]).astype(np.int32) for own in blocks]
    crowded = sum(np.bincount(own, minlength=1 << SLOTS_BITS) for own in slots) >= LEAST_USES
    return np.concatenate([own[np.flatnonzero(crowded[slot])] for own, slot in zip(blocks, slots, strict=True)])


def _places(pairs: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Where each pair stands in the sorted list ``known``; -1 if it does not."""
    table = np.full(1 << SLOTS_BITS, -1, np.int32)
    table[_slot(known)] = np.arange(len(known))
    place = table[_slot(pairs)]
    other = np.flatnonzero((place >= 0) & (known[place] != pairs))  # two pairs share a slot
    found = np.minimum(np.searchsorted(known, pairs[other]), len(known) - 1)
    place[other] = np.where(known[found] == pairs[other], found, -1)
    return place


def _overlapping(at: np.ndarray, after: np.ndarray, twins: np.ndarray) -> np.ndarray:
    """Of the pairs ``twins`` of two equal symbols, those that overlap the one before: every second in a run (a a a)."""
    own, order = at[twins], np.arange(len(twins))
    joined = np.zeros(len(twins), bool)
    joined[1:] = after[own[:-1]] == own[1:]
    return twins[(order - np.maximum.accumulate(np.where(joined, 0, order))) % 2 == 1]


def compress(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols that stand for ``ids``, and the rules: row ``k`` has the two symbols that ``first_free(ids) + k`` replaces.

    A round counts the pairs and replaces each one wherever it is more frequent than
    those it overlaps with, so frequent pairs go first without a pass for each. A place is looked at again
    only while its pair is frequent, or once a symbol beside it has changed. Pairs with a symbol that is made in
    several rounds can become frequent later, so all places have their turn again until no pair has ``LEAST_USES`` uses.
    """
    first, n = first_free(ids), len(ids)
    # The last entry stands for both ends of the text.
    symbols = np.append(ids.astype(np.int64), -1)
    after, ahead = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
    rank_at = np.zeros(n + 1, np.int32)
    numbers: dict[int, int] = {}
    at, seen = np.arange(max(0, n - 1), dtype=np.int32), -1
    while len(at):
        at = _crowded(symbols, after, at)
        pairs = symbols[at] << 32 | symbols[after[at]]
        free = np.ones(len(at), bool)
        free[_overlapping(at, after, np.flatnonzero(pairs >> 32 == pairs & 0xFFFFFFFF))] = False
        counted = np.sort(pairs[free])
        edges = np.flatnonzero(np.diff(counted, prepend=-1))
        uses = np.diff(edges, append=len(counted))
        often = uses >= LEAST_USES
        frequent, uses = counted[edges[often]], uses[often]
        if not len(frequent):
            at = np.flatnonzero(symbols >= 0)[:-1].astype(np.int32)
            if seen == len(at):
                break
            seen = len(at)
            continue
        place = _places(pairs, frequent)
        stays = np.flatnonzero(place >= 0)
        at, place, free = at[stays], place[stays], free[stays]
        rank = np.empty(len(frequent), np.int32)
        rank[np.lexsort((_slot(frequent), uses))] = np.arange(1, len(frequent) + 1)
        own = rank[place] * free
        rank_at[at] = own
        wins = (own > rank_at[ahead[at]]) & (own > rank_at[after[at]])
        rank_at[at] = 0
        made = np.bincount(place[wins], minlength=len(frequent)) >= LEAST_USES
        wins &= made[place]
        number = np.zeros(len(frequent), np.int64)
        number[made] = [first + numbers.setdefault(pair, len(numbers)) for pair in frequent[made].tolist()]
        hits = at[wins]
        gone = after[hits]
        symbols[hits], symbols[gone] = number[place[wins]], -1
        after[hits] = after[gone]
        ahead[after[hits]] = hits
        turn = np.zeros(n + 1, bool)
        turn[at], turn[ahead[hits]], turn[gone], turn[-1] = True, True, False, False
        at = np.flatnonzero(turn).astype(np.int32)
        at = at[after[at] < n]
    pairs = np.array(list(numbers), np.int64)
    return symbols[symbols >= 0].astype(np.uint32), np.stack([pairs >> 32, pairs & 0xFFFFFFFF], axis=1).astype(np.uint32)


class Grammar:
    """Expands symbols: ``lengths`` tells how many ids each one stands for."""

    def __init__(self, first_rule: int, rules: np.ndarray):
        self.lengths = np.ones(first_rule + len(rules), np.int64)
        expansions: list[np.ndarray] = []
        part = lambda symbol: expansions[symbol - first_rule] if symbol >= first_rule else np.array([symbol], np.uint32)
        for k, (left, right) in enumerate(rules.tolist()):
            expansions.append(np.concatenate([part(left), part(right)]))
            self.lengths[first_rule + k] = len(expansions[-1])
        self.ids = np.concatenate([np.arange(first_rule, dtype=np.uint32), *expansions])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        return self.ids[_spread(self.starts[symbols], self.lengths[symbols])]


def write_file(out: BinaryIO, doc_ids: list[int], ids: list[bytes]) -> None:
    """Write documents in their order: their numbers and lengths, the rules, the blocks' places, the blocks."""
    flat = np.frombuffer(b"".join(ids), "<u4")
    symbols, rules = compress(flat)
    first_rule = first_free(flat)
    lengths = Grammar(first_rule, rules).lengths
    packed = symbols.astype("<u2" if first_rule + len(rules) <= 1 << 16 else "<u4")
    blocks = [packed[k : k + BLOCK_SYMBOLS] for k in range(0, len(packed), BLOCK_SYMBOLS)]
    stored = [pa.compress(b.tobytes(), "zstd", asbytes=True) for b in blocks]
    places = [[lengths[b].sum(), len(b), len(s)] for b, s in zip(blocks, stored, strict=True)]
    for table in (
        np.array(doc_ids, "<i8"), np.array([len(x) // 4 for x in ids], "<i8"), np.array([first_rule, packed.itemsize], "<i8"),
        rules.astype("<u4"), np.array(places, "<i8").reshape(-1, 3),
    ):
        np.save(out, table)
    out.write(b"".join(stored))


class TokenFile:
    """Random access to the documents of a file that :func:`write_file` wrote."""

    def __init__(self, file: BinaryIO):
        self.file = file
        self.doc_ids, self.sizes, (first_rule, self.width), rules, self.places = (np.load(file) for _ in range(5))
        self.body, self.grammar = file.tell(), Grammar(int(first_rule), rules)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.block_starts = np.append(0, np.cumsum(self.places[:, 0]))
        self.offsets = np.append(0, np.cumsum(self.places[:, 2]))

    @lru_cache(maxsize=2)
    def _block(self, k: int) -> np.ndarray:
        self.file.seek(self.body + int(self.offsets[k]))
        data = self.file.read(int(self.places[k, 2]))
        symbols = pa.decompress(data, int(self.places[k, 1] * self.width), "zstd", asbytes=True)
        return self.grammar.expand(np.frombuffer(symbols, f"<u{self.width}"))

    def read(self, k: int) -> np.ndarray:
        """The ids of the file's ``k``-th document; only the blocks that hold it are read."""
        start, stop = int(self.starts[k]), int(self.starts[k] + self.sizes[k])
        first = int(np.searchsorted(self.block_starts, start, "right")) - 1
        last = int(np.searchsorted(self.block_starts, stop, "left"))
        found = [self._block(b)[max(0, start - int(self.block_starts[b])) : stop - int(self.block_starts[b])] for b in range(first, last)]
        return np.concatenate(found) if found else np.empty(0, np.uint32)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID, file_ids: int = FILE_IDS) -> DataFrame:
    """Encode every whole text, append ``end_id``, and write the ids to files in ascending ``doc_id`` order.

    Returns a row for each file: its name ``file``, its smallest and largest ``doc_id``, and ``start``, the number
    of ids in all files before it. A null text counts as empty. Rows with equal ``doc_id`` follow each
    other in no set order. Only files that this returns belong to the result: a task that
    was lost can leave an unlisted file behind. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    end = np.array([end_id], "<u4").tobytes()

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, (files, name) = _encoder(tokenizer_file), file_system(folder)
        files.create_dir(name)
        doc_ids, ids, size, number = [], [], 0, 0

        def stored() -> pa.RecordBatch:
            file = f"{uuid.uuid4().hex}.ids"
            with files.open_output_stream(f"{name}/{file}", compression=None) as out:
                write_file(out, doc_ids, ids)
            return pa.RecordBatch.from_pylist([{"file": file, "first": doc_ids[0], "last": doc_ids[-1], "number": number, "n": size}])

        for batch in batches:
            step = max(1, batch.num_rows * CHUNK_BYTES // max(batch.nbytes, 1))
            for k in range(0, batch.num_rows, step):
                some = batch.slice(k, step)
                for doc, own in zip(some.column(0).to_pylist(), encoder.encode(some.column(1).to_pylist()), strict=True):
                    doc_ids.append(doc)
                    ids.append(own + end)
                    size += len(own) // 4 + 1
                    if size >= file_ids:
                        yield stored()
                        doc_ids, ids, size, number = [], [], 0, number + 1
        if ids:
            yield stored()

    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    listed = written(ordered.mapInArrow(filed, "file string, first long, last long, number long, n long"), f"{folder}-files")
    before = Window.orderBy("first", "last", "number").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    return listed.select("file", "first", "last", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))


CHUNK_BYTES = 4 << 20


def read_token_files(listed: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32`` of every document in the files."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, name = file_system(folder)
        for batch in batches:
            for file, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with files.open_input_file(f"{name}/{file}") as source:
                    found = TokenFile(source)
                    sums = [zlib.crc32(found.read(k).astype("<u4").tobytes()) for k in range(len(found.doc_ids))]
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, (found.doc_ids, found.starts + start, found.sizes, np.array(sums, np.int64)))],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    spread = listed.select("file", "start").repartition(max(1, listed.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def filed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ``documents`` table to token files with the tokenizer in ``TOKENIZER_DIR``, and read them back."""
    folder = f"{new_folder(spark, 'tokens')}/files"
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    listed = write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), folder, tokenizer_file)
    return read_token_files(listed, folder)
