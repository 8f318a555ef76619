"""Phrases whose words stand together far more often than their own frequencies suggest.

Texts are parsed prefix-free: certain pairs of words, chosen by their content,
begin a new chunk, so passages that repeat across documents fall into the same
chunks. The distinct chunks form a dictionary with the frequency of each, and
phrases are counted inside the dictionary alone. Neighbouring chunks overlap by
one word less than the longest phrase; a phrase belongs to the chunk where it starts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from storelens.llm.storage import new_folder, written

SPACE, WORD, BREAK = 0, 1, 2
KIND = np.full(256, WORD, np.uint8)
KIND[list(b" \t")] = SPACE
KIND[list(b".,;:!?\n\v\f\r")] = BREAK
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
#: One in so many pairs of words begins a chunk, unless the caller says otherwise.
CHUNK_WORDS = 64
#: Odd 64-bit factors that mix the length and three bytes of a word.
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
#: Bytes of text that a task cuts, or of chunks in which it counts, in one go.
CUT_AT_ONCE, COUNT_AT_ONCE = 2 << 20, 6 << 20
ROWS_AT_ONCE = 1 << 16
#: Bits that tell likely phrases, sent to every task; Spark builds bitmaps in blocks of so many.
LIKELY_BITS, BLOCK_BITS = 1 << 28, 1 << 15
#: Each language is ranked in so many parts before their best are ranked together.
RANK_PARTS = 256


class Symbols:
    """The words and break marks of an array of texts, as byte positions in their lower-cased bytes."""

    def __init__(self, texts: pa.Array):
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        self.data, kind = LOWER[data], KIND[data]
        inside = np.zeros(len(data) + 1, bool)  # whether a byte continues the word of the byte before
        inside[1:-1] = (kind[1:] == WORD) & (kind[:-1] == WORD)
        inside[offsets] = False
        self.solid = kind != SPACE
        self.start = np.flatnonzero(self.solid & ~inside[:-1])
        self.end = np.flatnonzero(self.solid & ~inside[1:]) + 1
        self.is_break = kind[self.start] == BREAK
        #: The first symbol of each text, and the number of all symbols.
        self.first = np.searchsorted(self.start, offsets)

    def begins_chunk(self, chunk_words: int) -> np.ndarray:
        """Whether a chunk starts at a symbol: at the first of a text, and where this one and the next say so."""
        middle = (self.start + self.end) // 2
        parts = (self.end - self.start, self.data[self.start], self.data[self.end - 1], self.data[middle])
        mixed = sum(p.astype(np.uint64) * f for p, f in zip(parts, FACTORS, strict=True))
        mixed ^= mixed >> np.uint64(29)
        begins = np.zeros(len(self.start) + 1, bool)
        begins[:-2] = ((mixed[:-1] * FACTORS[0] + mixed[1:] * FACTORS[1]) >> np.uint64(32)) % np.uint64(chunk_words) == 0
        begins[self.first[1:] - 1] = False  # the next word is another text's
        begins[self.first] = True
        return begins[:-1]


def _gathered(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.Table]:
    """Join small batches and cut large ones, to tables of about ``least`` bytes."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        step = max(1, int(batch.num_rows * least / max(batch.nbytes, 1)))
        for start in range(0, batch.num_rows, step):
            waiting.append(batch.slice(start, step))
            if sum(b.nbytes for b in waiting) >= least:
                yield pa.Table.from_batches(waiting).combine_chunks()
                waiting = []
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks()


def _chunks(longest: int, chunk_words: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _gathered(batches, CUT_AT_ONCE):
            found = Symbols(table["text"].chunk(0))
            begin = np.flatnonzero(found.begins_chunk(chunk_words))
            text = np.searchsorted(found.first, begin, "right") - 1
            own_end = np.append(begin[1:], len(found.start))
            end = np.minimum(own_end + longest - 1, found.first[text + 1])
            data = found.data.tobytes()
            spans = zip(found.start[begin].tolist(), found.end[end - 1].tolist(), strict=True)
            columns = [table["lang"].chunk(0).take(pa.array(text)), pa.array([data[a:b] for a, b in spans], pa.binary())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(end - own_end, pa.int32())], ["lang", "chunk", "shared"])

    return cut


class LikelyPhrases:
    """A bitmap of hashes: tells most rare phrases from frequent ones, and never takes a frequent one for rare."""

    def __init__(self, bits: int):
        self.blocks = np.zeros((bits // BLOCK_BITS, BLOCK_BITS // 8), np.uint8)

    def add(self, phrases: DataFrame) -> None:
        """Take in the column ``phrase``; only blocks of bits reach the driver."""
        place = F.pmod(F.xxhash64("phrase"), F.lit(self.blocks.size * 8)) + 1
        bits = F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
        for row in phrases.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(bits).collect():
            self.blocks[row.block - 1] |= np.frombuffer(row.bits, np.uint8)

    def __call__(self, phrases: pa.Array) -> np.ndarray:
        place = np.fromiter((xxh64_intdigest(p, 42) for p in phrases.to_pylist()), np.uint64, len(phrases)) % np.uint64(self.blocks.size * 8)
        return self.blocks.ravel()[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1


def phrase_counts(
    chunks: pa.Array, shared: np.ndarray, times: np.ndarray, length: int, likely: Callable[[pa.Array], np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """All phrases of ``length`` words whose shorter parts are all ``likely``, and their weighted counts.

    A phrase counts where it starts, unless that is among the last ``shared`` symbols of a chunk.
    """
    found = Symbols(chunks)
    ends = np.append(0, np.cumsum(found.end - found.start)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(found.data[found.solid])])
    words = words.dictionary_encode()
    ids, vocabulary = words.indices.to_numpy(), words.dictionary
    chunk = np.repeat(np.arange(len(chunks), dtype=np.int32), np.diff(found.first))
    at = np.flatnonzero(~found.is_break)
    key, phrases = ids[at], vocabulary
    for n in range(1, length):
        going = np.zeros(len(ids) + 1, bool)
        going[at] = likely(phrases)[key]
        # The longer phrase consists of the one here and the one that starts at the next word.
        longer = going[at] & going[at + 1]
        longer[longer] = chunk[at[longer]] == chunk[at[longer] + 1]
        at, key = at[longer], key[longer].astype(np.int64) * len(vocabulary) + ids[at[longer] + n]
        coded = pa.array(key).dictionary_encode()
        key, distinct = coded.indices.to_numpy(), coded.dictionary.to_numpy()
        before, last = phrases.take(pa.array(distinct // len(vocabulary))), vocabulary.take(pa.array(distinct % len(vocabulary)))
        phrases = pc.binary_join_element_wise(before, last, b" ")
    own = at < found.first[chunk[at] + 1] - shared[chunk[at]]
    counts = np.bincount(key[own], times[chunk[at[own]]], len(phrases)).astype(np.int64)  # sums are doubles, exact up to 2 ** 53
    return phrases.filter(pa.array(counts > 0)), counts[counts > 0]


def _counts(length: int, likely: Broadcast[LikelyPhrases]):
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _gathered(batches, COUNT_AT_ONCE):
            for lang in table["lang"].unique():
                own = table.filter(pc.equal(table["lang"], lang)).combine_chunks()
                phrases, times = phrase_counts(own["chunk"].chunk(0), own["shared"].to_numpy(), own["times"].to_numpy(), length, likely.value)
                yield from pa.table([pa.repeat(lang, len(times)), phrases, pa.array(times)], ["lang", "phrase", "times"]).to_batches(ROWS_AT_ONCE)

    return counted


def frequent_phrases(docs: DataFrame, longest: int = 3, least: int = 10, chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """``lang``, ``phrase`` (words joined by a space), ``words`` and ``times`` of all phrases of up to ``longest``
    words that occur ``least`` times or more in documents of that language.

    The row with an empty phrase holds the number of all words of the language. See :func:`collocations`.

    One length is counted after the other. No phrase is more frequent than its parts, so a bitmap of the shorter
    frequent phrases spares the shuffle most rare ones. Its size is fixed; where it fills up, more rare ones pass.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "phrases")
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")
    texts = docs.where("text IS NOT NULL").select(lang, F.col("text").cast("string").alias("text"))
    chunks = texts.mapInArrow(_chunks(longest, chunk_words), "lang string, chunk binary, shared int")
    dictionary = written(chunks.groupBy("lang", "chunk", "shared").agg(F.count("*").alias("times")), f"{folder}/dictionary")
    likely = LikelyPhrases(LIKELY_BITS)
    found = []
    for words in range(1, longest + 1):
        sent = spark.sparkContext.broadcast(likely)
        counts = dictionary.mapInArrow(_counts(words, sent), "lang string, phrase binary, times long")
        counts = counts.groupBy("lang", "phrase").agg(F.sum("times").alias("times"))
        if words == 1:
            counts = written(counts, f"{folder}/words")
            found.append(counts.groupBy("lang").agg(F.sum("times").alias("times")).selectExpr("lang", "'' AS phrase", "0 AS words", "times"))
        counts = counts.where(F.col("times") >= least).select("lang", F.col("phrase").cast("string").alias("phrase"), F.lit(words).alias("words"), "times")
        counts = written(counts, f"{folder}/{words}")
        found.append(counts)
        if words < longest:
            likely.add(counts)
    return reduce(DataFrame.union, found)


def collocations(
    docs: DataFrame, longest: int = 3, least: int = 10, share: int = 50, first: int = 2000, chunk_words: int = CHUNK_WORDS
) -> DataFrame:
    """The ``first`` best collocations of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``docs`` has ``text`` and ``lang``; other columns are ignored. A null language
    is ``und``; null and empty texts have no words, and repeated rows count each time.
    Letters A to Z are lower-cased. Phrases do not cross line ends and the marks ``.,;:!?``.

    A phrase of 2 to ``longest`` words that occurs ``a >= least`` times is cut in two after each of its
    words. With parts that occur ``l`` and ``r`` times, a cut scores ``floor(1000000 * a * a / (l * r))``;
    the lowest-scoring cut counts, of equal ones the first. Phrases are left out
    if a longer one that holds them occurs at least ``share`` percent as often.
    ``n`` is the number of words of the language. Ties in score are ranked by ``a``, then by phrase.
    A language without any such phrase has no rows.
    """
    counts = frequent_phrases(docs, longest, least, chunk_words)
    part = lambda name, times: counts.where("words > 0").select("lang", F.col("phrase").alias(name), F.col("times").alias(times))
    candidates = counts.where("words > 1").select("lang", "phrase", F.col("times").alias("a"), "words", F.split("phrase", " ").alias("parts"))
    stretch = lambda start, length: F.array_join(F.slice("parts", start, length), " ")
    cuts = candidates.select("lang", "phrase", "a", "words", "parts", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": stretch(F.lit(1), F.col("k")), "right": stretch(F.col("k") + 1, F.col("words") - F.col("k"))})
    cuts = cuts.select("lang", "phrase", "a", "k", "left", "right").join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    whole = lambda c: f"cast({c} AS decimal(19, 0))"
    score = F.expr(f"({whole('a')} * {whole('a')} * 1000000) div ({whole('l')} * {whole('r')})")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    longer = candidates.where("words > 2").withColumn("length", F.explode(F.expr("sequence(2, words - 1)")))
    longer = longer.withColumn("start", F.explode(F.expr("sequence(1, words - length + 1)")))
    longer = longer.groupBy("lang", stretch(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("within"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.col("within").isNull() | (100 * F.col("within") < share * F.col("a")))
    kept = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    order = F.desc("score"), F.desc("a"), F.asc("phrase")
    best_of = lambda rows, *keys: rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= first)
    best = best_of(kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))), "lang", "part")
    totals = counts.where("words = 0").select("lang", F.col("times").alias("n"))
    ranked = best_of(best.drop("rank", "part"), "lang").join(totals, "lang")
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`collocations` of the ``documents`` table."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
