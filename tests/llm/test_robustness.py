"""Tests that corpus operator results are independent of task retries and batch size."""

import pytest
from pyspark.sql.functions import col, lit

from riskloom.llm import bpe, queries
from riskloom.llm.__main__ import main
from riskloom.llm.host_reputation import classify_urls
from riskloom.llm.html_extraction import extract_main_text
from riskloom.llm.mixing import mix_sources, compute_sampling_rates
from riskloom.llm.pii import detect_pii
from riskloom.llm.quality_classifier import score_quality, train_quality_model
from riskloom.llm.quality_rules import apply_rules
from riskloom.llm.simhash import drop_near_duplicates
from riskloom.llm.sketches import with_sketches
from riskloom.llm.token_counts import count_tokens
from riskloom.llm.vocabulary import tokenizer_path
from tests.compare import assert_rows_equal
from tests.llm.corpus import make_documents_df, make_prose
from tests.test_retries import inject_task_failures

TOKENIZER_PATH = tokenizer_path(queries.TRAINING_TOKENIZER)

OPERATORS = {
    "bpe": lambda docs: bpe.round_trip(docs, TOKENIZER_PATH, max_broadcast_bytes=4_000),
    "classifier": lambda docs: score_quality(
        docs, train_quality_model(docs, docs, steps=5)
    ),
    "mixing": lambda docs: mix_sources(docs, compute_sampling_rates(docs)),
    "simhash": drop_near_duplicates,
    "urls": lambda docs: classify_urls(docs, docs.withColumn("good", col("quality"))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_and_small_batches_do_not_change_results(spark, name):
    # A third of the rows are duplicates with the same text, source and host.
    texts = [
        f"{make_prose(doc_id, 40)} rare{doc_id}" if doc_id % 3 else "copy"
        for doc_id in range(90)
    ]
    docs = make_documents_df(spark, texts).selectExpr(
        "*",
        "int(doc_id % 2) AS quality",
        "concat('s', if(text = 'copy', 0, doc_id % 7)) AS source",
        "concat('http://', source, '.example.org/') AS url",
    )
    expected = OPERATORS[name](docs).collect()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        assert_rows_equal(OPERATORS[name](inject_task_failures(docs)), expected)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    malformed_df = spark.sql(
        "SELECT 1L AS doc_id, string(X'61ff20626f4063642e6566') AS text"
    )
    results = []
    for docs in (malformed_df, malformed_df.withColumn("text", lit("a� bo@cd.ef"))):
        docs = with_sketches(
            apply_rules(detect_pii(count_tokens(docs, TOKENIZER_PATH)))
        )
        results.append(extract_main_text(docs, "text").collect())
    assert results[0] == results[1]


def test_cli_writes_query_result(spark, small_tables, tmp_path):
    main(["rule_verdicts", small_tables, str(tmp_path)])
    expected = queries.rule_verdicts(spark, small_tables).collect()
    assert_rows_equal(spark.read.parquet(str(tmp_path)), expected)
