"""Tests for the corpus pipeline stages, using synthetic documents with known edge cases."""

import hashlib
from itertools import pairwise

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from riskloom.llm.staging import materialize
from tests.compare import assert_rows_equal
from tests.llm.corpus import make_df, make_prose

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
CONFLICTING_COLUMNS = [
    "score",
    "predicted",
    "doc",
    "key",
    "spans",
    "redacted",
    "rate",
    "copy",
    "row",
]

CLEAN_TEXTS = {doc_id: make_prose(doc_id) for doc_id in range(150)}
LOW_QUALITY_TEXTS = {
    doc_id: make_prose(doc_id).replace(" ", "### ") for doc_id in range(200, 230)
}
LONG_TEXT = make_prose(300, 50_000)
# The email address is synthetic.
DUPLICATE_AND_PII_TEXTS = {
    300: LONG_TEXT,
    301: f"{LONG_TEXT} more",
    302: CLEAN_TEXTS[0],
    303: f"{make_prose(303)} jo@example.org",
}
TEXTS = CLEAN_TEXTS | LOW_QUALITY_TEXTS | DUPLICATE_AND_PII_TEXTS | {304: None, 305: ""}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    label_rows = [
        (doc_id, int(doc_id in CLEAN_TEXTS), 0)
        for doc_id in CLEAN_TEXTS | LOW_QUALITY_TEXTS
    ]
    make_df(spark, label_rows, LABELS_SCHEMA).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    rows = [
        (
            doc_id,
            text,
            None,
            "web" if doc_id % 10 else None,
            len(text) if text else None,
        )
        for doc_id, text in TEXTS.items()
    ]
    docs = make_df(spark, [*rows, rows[1]], DOCS_SCHEMA).withColumns(
        {col: lit(col) for col in CONFLICTING_COLUMNS}
    )
    stage_outputs, input_dtypes = [], docs.dtypes
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir), name)
        stage_outputs.append(docs.collect())
    return stage_outputs


def test_quality_filter_drops_only_low_quality_documents(results):
    assert sorted(row.doc_id for row in results[0]) == sorted(
        [1, *TEXTS.keys() - LOW_QUALITY_TEXTS.keys()]
    )


def test_deduplication_keeps_one_document_per_group(results):
    assert sorted(row.doc_id for row in results[1]) == [*CLEAN_TEXTS, 300, 303, 304]


def test_redaction_changes_only_pii(results):
    (changed,) = set(results[2]) - set(results[1])
    assert changed.text == f"{make_prose(303)} [EMAIL]" and changed.n_chars == len(
        changed.text
    )
    assert len(results[2]) == len(results[1])


def test_mixing_replicates_redacted_rows(results):
    assert set(results[3]) <= set(results[2]) and len(set(results[3])) < len(results[3])


def test_every_copy_is_tokenized_and_round_trips(results):
    digests = [
        hashlib.sha256((row.text or "").encode()).hexdigest() for row in results[3]
    ]
    assert_rows_equal(
        [(row.doc_id, row.decoded_sha256) for row in results[4]],
        zip((row.doc_id for row in results[3]), digests),
    )
    assert sum(prev.doc_id == curr.doc_id for prev, curr in pairwise(results[4])) < 10
    assert all(row[name] == name for row in results[4] for name in CONFLICTING_COLUMNS)


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    make_df(spark, [], DOCS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, [], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
