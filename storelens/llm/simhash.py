"""Near-duplicate documents by SimHash fingerprints and a generalised pigeonhole search.

Two fingerprints that differ in at most ``d`` of 64 bits, cut into ``m``
groups of bits with thresholds ``t_1 .. t_m`` whose sum is ``d - m + 1``, must
differ in at most ``t_i`` bits of some group ``i``. Correlated bits share a
group, so the groups stay independent of each other, and dynamic programming
chooses the thresholds that cost least for the corpus at hand. Any choice finds
every link; only the time differs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.graph import connected_components
from storelens.llm.storage import new_folder, written

BITS = 64
#: Seconds that one signature row and one comparison take, roughly; the search plan minimises their sum.
SIGNATURE_COST = 3e-6
COMPARISON_COST = 3e-9
#: Fingerprints of one bucket that a task compares at once; larger buckets are split.
BUCKET_ROWS = 4096
HASHES_AT_ONCE = 1 << 16
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes | None, shingle_words: int = 4, seed: int = 42) -> int:
    """The SimHash of a UTF-8 text: each bit is set if most shingle hashes have it set.

    Only A-Z is lower-cased, and only ASCII white space separates words. A text
    with fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = max(1, len(words) - shingle_words + 1)
    votes = np.zeros((BITS // 8, 8), np.int64)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    for start in range(0, shingles, HASHES_AT_ONCE):
        stop = min(start + HASHES_AT_ONCE, shingles)
        hashes = np.array([digest(join(words[i : i + shingle_words]), seed) for i in range(start, stop)], np.uint64)
        octets = hashes.view(np.uint8).reshape(-1, 8)
        for k in range(8):
            votes[k] += np.bincount(octets[:, k], minlength=256) @ _BYTE_BITS
    return int.from_bytes(np.packbits(2 * votes.ravel() > shingles, bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every document."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks, pa.int64())], ["doc_id", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(hashed, "doc_id long, fingerprint long")


def bit_statistics(marks: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and in how many of them each pair of bits is set together."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            octets = batch.column(0).to_numpy().view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(octets, axis=1, bitorder="little").astype(np.float32)
            rows, both = rows + len(bits), both + bits.T @ bits
        cells = np.append(both.ravel(), rows).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "n"])

    total = marks.select("fingerprint").mapInArrow(counted, "cell long, n long").groupBy("cell").agg(F.sum("n"))
    cells = np.zeros(BITS * BITS + 1, np.int64)
    for cell, n in total.collect():  # always 4,097 rows
        cells[cell] = n
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def group_bits(rows: int, both: np.ndarray, groups: int) -> list[list[int]]:
    """Cut the bits into groups of nearly equal width that gather correlated bits."""
    share = np.diag(both) / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    alike = np.abs(both / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, found = set(range(BITS)), []
    for k in range(groups):
        width = BITS // groups + (k < BITS % groups)
        group = [max(free, key=lambda b: (alike[b, list(free)].sum(), -b))]
        free.discard(group[0])
        while len(group) < width:
            nearest = max(free, key=lambda b: (alike[b, group].sum(), -b))
            group.append(nearest)
            free.discard(nearest)
        found.append(sorted(group))
    return found


def plan_search(rows: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """The groups to search and the bits that may differ in each, at the least estimated cost."""
    rows = max(rows, 1)
    share = np.diag(both) / rows
    differ = 2 * share * (1 - share)
    best: tuple[float, list[tuple[list[int], int]]] = (np.inf, [])
    for m in range(1, distance + 2):
        groups = group_bits(rows, both, m)
        # cheapest[s]: cost and thresholds of the groups so far that use up s of the distance + 1 units
        cheapest: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for group in groups:
            costs = [0.0]
            for t in range(distance + 1):
                signatures = _choose(len(group), t)
                agree = np.prod(1 - np.sort(differ[group])[t:])  # all but t masked bits are equal
                costs.append(signatures * (rows * SIGNATURE_COST + rows * rows / 2 * agree * COMPARISON_COST))
            cheapest = {
                s: min(
                    (cheapest[s - u][0] + costs[u], [*cheapest[s - u][1], u - 1])
                    for u in range(s + 1)
                    if s - u in cheapest
                )
                for s in range(distance + 2)
            }
        cost, thresholds = cheapest[distance + 1]
        if cost < best[0]:
            best = cost, [(g, t) for g, t in zip(groups, thresholds, strict=True) if t >= 0]
    return best[1]


def _choose(n: int, k: int) -> int:
    return sum(1 for _ in combinations(range(n), k)) if k < 3 else int(np.prod([(n - i) / (i + 1) for i in range(k)]))


def near_pairs(marks: np.ndarray, ids: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever fingerprints of a bucket reach each other, but not each pair.

    A fingerprint that has been reached is compared with those not reached yet
    only, so a dense bucket costs little more than one pass and gives fewer
    links than it has members.
    """
    found, marks = [], marks.view(np.uint64)
    while len(marks) > 1:
        reached, marks, ids = [(marks[0], ids[0])], marks[1:], ids[1:]
        while reached and len(marks):
            mark, own = reached.pop()
            near = np.bitwise_count(marks ^ mark) <= distance
            if near.any():
                found.append((np.full(near.sum(), own), ids[near]))
                reached += zip(marks[near], ids[near], strict=True)
                marks, ids = marks[~near], ids[~near]
    return found


def _bucket_links(distance: int):
    def linked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by bucket; the last bucket of a batch may go on in the next."""
        rest = np.empty((3, 0), np.int64)
        for batch in _then_end(batches):
            if batch is not None:
                rest = np.concatenate([rest, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            cuts = np.flatnonzero(np.diff(rest[0])) + 1
            ends = np.append(cuts, rest.shape[1]) if batch is None else cuts
            starts = np.append(0, ends[:-1])[: len(ends)]
            found = []
            for a, b in zip(starts, ends, strict=True):
                if b - a > 1:
                    found += near_pairs(rest[1, a:b], rest[2, a:b], distance)
            if len(ends):
                rest = rest[:, ends[-1] :]
            if found:
                sides = [pa.array(np.concatenate(side)) for side in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(sides, ["a", "b"])

    return linked


def _then_end(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def fingerprint_links(marks: DataFrame, distance: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``distance`` bits of each other.

    ``marks`` holds distinct ``fingerprint`` values with a ``doc_id`` to name
    each. A bucket above ``bucket_rows`` is cut into parts, and each two parts
    meet in a task of their own, so no task ever holds a whole large bucket.
    """
    rows, both = bit_statistics(marks)
    keep = []
    for k, (group, threshold) in enumerate(plan_search(rows, both, distance)):
        for free in combinations(group, threshold):
            mask = sum(1 << bit for bit in group if bit not in free)
            keep.append((k, sum(1 << bit for bit in free), mask - (1 << 64) * (mask >> 63)))
    masks = F.array(*(F.struct(F.lit(str((k, free))).alias("part"), F.lit(mask).alias("mask")) for k, free, mask in keep))
    signed = marks.select("fingerprint", "doc_id", F.explode(masks).alias("m"))
    signed = signed.select(
        F.xxhash64("m.part", F.col("fingerprint").bitwiseAND(F.col("m.mask"))).alias("bucket"), "fingerprint", "doc_id"
    )
    large = signed.groupBy("bucket").count().where(F.col("count") > bucket_rows)
    parts = F.ceil(F.coalesce("count", F.lit(1)) / bucket_rows).cast("int")
    cut = signed.join(large, "bucket", "left").select(
        "bucket", "fingerprint", "doc_id", F.pmod(F.xxhash64("fingerprint"), parts).alias("own"),
        F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"),
    )
    task = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    dealt = cut.select(task.alias("bucket"), "fingerprint", "doc_id").repartition("bucket").sortWithinPartitions("bucket")
    return dealt.mapInArrow(_bucket_links(distance), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints chain together by at most ``distance`` differing bits.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null,
    empty or blank text has fingerprint 0. Returns one row for each input row:
    ``doc_id``, ``fingerprint`` as a long and ``component_id``, the smallest
    ``doc_id`` of the group, which is null only if all of the group are. Rows that
    share a ``doc_id`` can be in different groups. An empty table gives an empty result.
    """
    folder = new_folder(docs.sparkSession, "simhash")
    marked = written(fingerprints(docs, shingle_words), f"{folder}/documents")
    marks = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), f"{folder}/fingerprints")
    own = F.col("fingerprint")
    groups = connected_components(fingerprint_links(marks.select(own, own.alias("doc_id")), distance))
    grouped = marks.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    grouped = written(grouped.select(own, "doc_id", F.coalesce("component", own).alias("component")), f"{folder}/groups")
    first = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = written(grouped.join(first, "component").select("fingerprint", "component_id"), f"{folder}/names")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table, with fingerprints as 16 hex digits."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = near_duplicates(docs, shingle_words=4, distance=4)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
