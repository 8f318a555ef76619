"""Exact copies among documents, found by a stream that remembers every text it has seen.

A first stream gives each arriving document a digest of its text. A second one
keeps a state per digest, on disk and without expiry: how many documents have
it, which of them stays, and where that one's text is stored. Documents whose
digest was seen before are then compared byte by byte. Both streams keep their
progress, so a later run reads only files that are new.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.storage import new_folder, written
from storelens.session import stream_session
from storelens.streaming.jobs import read_upsert_log, upsert_log_writer

PLACED = "doc_id long, digest binary, file string, row long"
#: The row that stays of equal texts: the largest by these columns, which also tell where its text is stored.
PLACE = ("doc_id", "file", "row")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _lower_ascii(text: Column) -> Column:
    """Letters A to Z in lower case, all others as they are; ``lower`` is faster, and does the same where all is ASCII."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(translated)


def _placed_texts(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """``doc_id``, ``digest``, ``file``, ``row`` and the normalised ``text`` of a table of documents in files."""
    place = docs.metadataColumn("_metadata")
    text = _lower_ascii(F.coalesce(docs["text"].cast("string"), F.lit("")))
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), text.alias("text"), place["file_path"].alias("file"), place["row_index"].alias("row"))
    return rows.select("doc_id", digest(F.col("text")).alias("digest"), "file", "row", "text")


def _groups(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.count("*").alias("copies"), F.max(F.struct(*PLACE)).alias("stays"))


def _labelled(rows: DataFrame, groups: DataFrame, *keys: str) -> DataFrame:
    """Each row with the document that stays of its group."""
    here = F.struct(*PLACE).eqNullSafe(F.col("stays"))
    return rows.join(groups, list(keys)).select(
        "doc_id", F.col("stays.doc_id").alias("keep_id"), F.col("copies").alias("group_size"), here.alias("kept"), "digest"
    )


def exact_copies(
    spark: SparkSession, source: str, folder: str, digest: Callable[[Column], Column] = sha256, files_per_batch: int | None = None
) -> DataFrame:
    """Group the documents in ``source``, a Parquet file or a folder where such files arrive, by equal text.

    Texts are equal if they are identical once the letters A to Z are lower-cased; a null text
    counts as empty, and columns other than ``doc_id`` and ``text`` are ignored. Returns one row per
    document: ``doc_id``, ``keep_id`` (largest ``doc_id`` of its group), ``group_size``, ``kept`` and ``digest``.
    One row of each group is ``kept``, also if several share a ``doc_id``. A null
    ``doc_id`` stays only if all of its group are null. No documents give no rows.

    State and progress are kept in ``folder``; a run with the same folder takes in the files that are new and
    returns all documents so far. Texts with equal digests that differ are told apart.
    """
    stored = spark.read.parquet(source)
    session = stream_session(spark)
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    parent, _, last = source.rstrip("/").rpartition("/")
    arriving = session.readStream.schema(stored.schema).options(**limit).parquet(f"{parent}/{{{last}}}")
    written_digests = _placed_texts(arriving, digest).drop("text").writeStream.format("parquet")
    written_digests.option("checkpointLocation", f"{folder}/digests-progress").trigger(availableNow=True).start(f"{folder}/digests").awaitTermination()

    seen = _groups(session.readStream.schema(PLACED).parquet(f"{folder}/digests"), "digest")
    states = seen.writeStream.outputMode("update").foreachBatch(upsert_log_writer(f"{folder}/seen"))
    states.option("checkpointLocation", f"{folder}/seen-progress").trigger(availableNow=True).start().awaitTermination()

    rows = spark.read.schema(PLACED).parquet(f"{folder}/digests")
    if rows.isEmpty():
        return rows.selectExpr("doc_id", "doc_id AS keep_id", "0L AS group_size", "true AS kept", "digest")
    run = new_folder(spark, "exact-copies")
    groups = written(read_upsert_log(spark, f"{folder}/seen", ["digest"]), f"{run}/groups")
    found = _labelled(rows, groups, "digest")

    texts = _placed_texts(stored, digest)
    hits = texts.join(groups.where("copies > 1"), "digest", "left_semi")
    unequal = hits.select("digest", "text").distinct().groupBy("digest").count().where("count > 1").select("digest")
    unequal = written(unequal, f"{run}/unequal")
    if unequal.isEmpty():
        return found
    apart = texts.join(unequal, "digest", "left_semi")
    return found.join(unequal, "digest", "left_anti").select(found.columns).union(_labelled(apart, _groups(apart, "digest", "text"), "digest", "text"))


def copied_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`exact_copies` of the ``documents`` table, in a state of its own."""
    found = exact_copies(spark, f"{tables_dir}/documents.parquet", new_folder(spark, "seen-texts"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
