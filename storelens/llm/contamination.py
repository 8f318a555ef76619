"""Benchmark passages in training texts, found by spaced-seed hashes.

A mask picks some of the words in a window and ignores the others, so a window
still hashes alike after a substitution at an ignored place. Windows of test
items and of texts with equal hashes are laid side by side, and a stretch of
words around the hit must agree up to a share of substitutions. Everything is
built from Spark's own functions; texts are read once and never shuffled whole.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Which words of a window count. Wherever two of 13 words are changed, a window among the 13 has neither at a place that counts.
MASK = "11010011"
COVERED_WORDS, COVERED_CHANGES = 13, 2
#: Words from the start of a window on that are compared, besides those that a passage can add on either side.
COMPARED_WORDS = 10
#: Most item windows that are broadcast, about 200 bytes each; beyond it both sides are shuffled by hash, texts as the words around each window.
BROADCAST_WINDOWS = 500_000
#: Texts are cut into blocks of so many words, as each window carries the words of its block.
BLOCK_WORDS = 128


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits; an empty word may stand at either end."""
    return F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+")


def mask_for(passage_words: int, changes: int) -> str:
    """A mask that finds every passage with up to ``changes`` changed words.

    Beyond what ``MASK`` covers, the longest run of words that must be left between the changes is hashed.
    """
    if passage_words >= COVERED_WORDS and changes <= COVERED_CHANGES:
        return MASK
    return "1" * max(1, math.ceil((passage_words - changes) / (changes + 1)))


def windows(words: Column, mask: str, first: Column, most: int | None = None) -> Column:
    """The hashes of the windows that begin at every word from ``first`` on, or at ``most`` of them."""
    hashed = lambda at: F.xxhash64(*(F.get(words, at + k) for k, bit in enumerate(mask) if bit == "1"))
    last = F.size(words) - len(mask)
    within = last if most is None else F.least(last, first + most - 1)
    return F.when(last >= first, F.transform(F.sequence(first, within), hashed))


def blocks(texts: DataFrame, before: int, after: int) -> DataFrame:
    """``texts`` cut into blocks of ``BLOCK_WORDS`` words, with up to ``before`` words ahead (``lead`` tells how many) and ``after`` behind."""

    def block(at: Column) -> Column:
        lead = F.least(at, F.lit(before))
        return F.struct(lead.alias("lead"), F.slice("words", at - lead + 1, lead + BLOCK_WORDS + after).alias("words"))

    starts = F.sequence(F.lit(0), F.size("words") - 1, F.lit(BLOCK_WORDS))
    return texts.select("doc_id", F.inline(F.transform(starts, block)))


def only_near(texts: DataFrame, before: int, after: int) -> DataFrame:
    """``texts`` with ``words`` cut to those from ``before`` words ahead of ``at`` to ``after`` words behind it, and ``at`` counted from there."""
    lead = F.least(F.col("at"), F.lit(before))
    near = F.slice("words", F.col("at") - lead + 1, lead + after)
    return texts.select("doc_id", near.alias("words"), lead.alias("at"), "hash")


def find_contamination(docs: DataFrame, benchmark: DataFrame, passage_words: int = 13, similarity: float = 0.8) -> DataFrame:
    """The ``doc_id`` and ``item_id`` of texts that hold a passage of a test item, each pair once.

    A passage is a stretch of ``passage_words`` words, aligned word by word, of
    which at least ``similarity`` are equal. Every one is found, wherever its
    changed words are.
    ``matched_words`` tells how many words around the best hit are equal. Null,
    empty and shorter texts or items match nothing; of items with equal words each
    is reported. Rows with equal ``doc_id`` count as one text.
    """
    around = passage_words - 1
    mask = mask_for(passage_words, passage_words - math.ceil(similarity * passage_words))
    compared = max(COMPARED_WORDS, len(mask)) + 2 * around
    items = benchmark.select("item_id", words_of(F.col("text")).alias("item_words"))
    items = items.select("item_id", "item_words", F.unhex(F.sha1(F.array_join("item_words", " "))).alias("wording"))
    names = items.select("item_id", "wording").distinct()
    items = items.dropDuplicates(["wording"])  # items with equal words are searched once
    items = items.select("wording", "item_words", F.posexplode(windows(F.col("item_words"), mask, F.lit(0))).alias("at", "hash"))
    first = F.greatest(F.lit(0), F.col("at") - around)
    items = items.select(
        "wording", "hash", (F.col("at") - first).alias("lead"),
        F.slice("item_words", first + 1, F.lit(compared)).alias("near_item"),
    )
    texts = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    texts = blocks(texts, around, compared)
    hashes = windows(F.col("words"), mask, F.col("lead"), BLOCK_WORDS)
    texts = texts.select("doc_id", "words", "lead", F.posexplode(hashes).alias("at", "hash"))
    texts = texts.select("doc_id", "words", (F.col("at") + F.col("lead")).alias("at"), "hash")
    if items.count() <= BROADCAST_WINDOWS:
        items = F.broadcast(items)
    else:
        texts = only_near(texts, around, compared)
    hits = texts.join(items, "hash")
    # A text that begins within the item lacks its first words: both sides then start later.
    late = F.greatest(F.lit(0), F.col("lead") - F.col("at"))
    hits = hits.select(
        "doc_id", "wording",
        F.slice("near_item", late + 1, F.size("near_item")).alias("near_item"),
        F.slice("words", F.col("at") - F.col("lead") + late + 1, F.size("near_item") - late).alias("near_text"),
    )
    equal = F.zip_with("near_item", "near_text", lambda a, b: F.when(a == b, 1).otherwise(0))
    hits = hits.select("doc_id", "wording", equal.alias("equal"))
    total = lambda flags: F.aggregate(flags, F.lit(0), lambda n, x: n + x)
    starts = F.sequence(F.lit(1), F.size("equal") - around)
    best = F.array_max(F.transform(starts, lambda s: total(F.slice("equal", s, passage_words))))
    hits = hits.select("doc_id", "wording", total(F.col("equal")).alias("n"), F.when(F.size("equal") > around, best).alias("best"))
    passed = hits.where(F.col("best") >= similarity * passage_words)
    found = passed.groupBy("doc_id", "wording").agg(F.max("n").alias("n")).join(names, "wording")
    return found.groupBy("doc_id", "item_id").agg(F.max("n").alias("matched_words"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which rows of ``documents`` hold passages of which ``benchmark`` items."""
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    return find_contamination(read("documents"), read("benchmark"))
