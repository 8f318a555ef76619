"""Prepares a table of documents for training a language model, stage by stage.

Each stage works on all that its predecessor kept, and is stored before the next one
begins. All but the last return documents with their columns: the good ones,
one of each group of near-duplicates, those without benchmark passages, and
those with personal data masked. The last one returns token ids.

Stages know documents by ``doc_id``. Rows without one are dropped by the first stage, as no decision can name
them. Rows that share one pass or fail together, until the second stage keeps one of them. Null and empty
texts pass unless they are judged bad; they are near-duplicates of each other. Empty tables pass through all stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.contamination import find_contamination
from storelens.llm.personal_data import redact
from storelens.llm.pieces import decode_documents, encode_documents
from storelens.llm.quality import good_documents
from storelens.llm.simhash import near_duplicates
from storelens.llm.storage import new_folder, written


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier takes for good and not toxic; those without ``doc_id`` go."""
    kept = good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group of near-duplicates, one row of those that share it."""
    groups = near_duplicates(docs, shingle_words=4, distance=4)
    first = docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")
    return first.dropDuplicates(["doc_id"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    found = find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data in their texts replaced by the name of its kind."""
    masked = docs.withColumn("text", redact(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that these decode to."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return decode_documents(encode_documents(docs, model_file), model_file)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn, from the ``documents`` table on."""
    folder = new_folder(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, sf_dir), f"{folder}/{k}")
    return docs
