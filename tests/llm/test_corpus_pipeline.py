"""Each stage of the corpus pipeline by itself, with rows that are made up for the test, and all stages in turn."""

from __future__ import annotations

import os

import pytest
from sentencepiece import SentencePieceProcessor
from table_folders import data_dir

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, quality int"
PASSAGE = "the quick brown fox jumps over the lazy dog while seven wizards vex a jolly judge"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, "en", "src", len(text or ""), 7) for i, text in rows], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(k, int(k % 2 == 0), 0) for k in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_rejected_documents_go(spark, folder):
    """Even numbers are good prose, odd ones junk."""
    rows = [(k, f"clear sentences about gardens number {k}" if k % 2 == 0 else f"click buy cheap pills now {k}") for k in range(300)]
    rows += [(None, "clear sentences about gardens"), (298, "clear sentences about gardens again")]
    kept = pipeline.keep_good(spark, documents(spark, rows), folder)
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars", "quality"]
    assert sorted(r.doc_id for r in kept.collect()) == [*range(0, 300, 2), 298]


def test_one_of_each_group_stays(spark, folder):
    text = " ".join(f"word{k}" for k in range(300))
    rows = [(4, text), (2, text), (2, text), (9, text + " more"), (5, "something else entirely, and short"), (7, None), (8, ""), (None, text)]
    kept = pipeline.keep_one_of_each_group(spark, documents(spark, rows), folder)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 5, 7]


def test_contaminated_documents_go(spark, folder):
    rows = [(1, "before " + PASSAGE + " after"), (2, "harmless"), (3, None), (2, "harmless")]
    assert sorted(r.doc_id for r in pipeline.drop_contaminated(spark, documents(spark, rows), folder).collect()) == [2, 2, 3]


def test_personal_data_is_masked(spark, folder):
    masked = {r.doc_id: r for r in pipeline.mask_personal_data(spark, documents(spark, [(1, "write to ann@example.org now"), (2, None)]), folder).collect()}
    assert "ann@" not in masked[1].text and masked[1].text.startswith("write to ") and masked[1].n_chars == len(masked[1].text)
    assert not masked[2].text


def test_encoding_decodes_to_the_text(spark, folder):
    (row,) = pipeline.encode(spark, documents(spark, [(1, "Some text.")]), folder).collect()
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert (row.doc_id, row.ids, row.text) == (1, library.encode("Some text."), "Some text.")


@pytest.mark.parametrize("stage", [name for name, _ in pipeline.STAGES])
def test_no_documents(spark, folder, stage):
    assert dict(pipeline.STAGES)[stage](spark, documents(spark, [(1, "a")]).limit(0), folder).count() == 0


def test_all_stages(spark):
    kept = pipeline.run(spark, data_dir("odd"))
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) > 100 and None not in ids
