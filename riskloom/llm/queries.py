"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic) for a subset of the documents, and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from riskloom.llm import bpe
from riskloom.llm.columns import sanitize_text
from riskloom.llm.host_reputation import classify_urls
from riskloom.llm.html_extraction import extract_main_text
from riskloom.llm.mixing import mix_sources, compute_sampling_rates
from riskloom.llm.page_outcomes import page_outcomes
from riskloom.llm.pii import BASE_PII_TYPES, detect_pii
from riskloom.llm.quality_classifier import (
    QualityModel,
    score_quality,
    train_quality_model,
)
from riskloom.llm.quality_rules import BASE_RULES, apply_rules
from riskloom.llm.simhash import find_near_duplicate_groups
from riskloom.llm.token_counts import count_tokens
from riskloom.llm.urls import UrlRule
from riskloom.llm.vocabulary import tokenizer_path
from riskloom.session import repartition_if_small
from riskloom.sources.tables import table_path

COUNTING_TOKENIZER = "word_bpe_49k.json"
TRAINING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 2_048

URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents with enough partitions to run Python workers on all cores."""
    return repartition_if_small(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% held-out test split."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def train_corpus_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality model on the labelled ``docs``, excluding the held-out split."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return train_quality_model(docs, labels.filter(~is_held_out()))


def with_digests(decoded: DataFrame) -> DataFrame:
    """Add ``n_tokens`` and the SHA-256 of the comma-joined ``ids``; replace ``text`` with its hash."""
    columns = {
        "n_tokens": size("ids").cast("long"),
        "ids_sha256": sha2(array_join(col("ids").cast("array<string>"), ","), 256),
        "decoded_sha256": sha2("text", 256),
    }
    return decoded.withColumns(columns).drop("text")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to host reputation."""
    pages, docs, labels = (
        read_corpus_table(spark, sf_dir, name)
        for name in ("pages", "documents", "labels")
    )
    outcomes = page_outcomes(pages, docs, labels)
    return classify_urls(pages.select("page_id", "url"), outcomes, URL_RULES).drop(
        "url"
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    return count_tokens(
        _documents(spark, sf_dir), tokenizer_path(COUNTING_TOKENIZER)
    ).select(
        "doc_id",
        octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    docs = _documents(spark, sf_dir)
    return with_digests(bpe.round_trip(docs, tokenizer_path(TRAINING_TOKENIZER))).drop(
        "ids"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample a shuffled, corpus-sized mix, weighting each source by the square root of its size."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return mix_sources(docs, compute_sampling_rates(docs))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    return extract_main_text(
        repartition_if_small(read_corpus_table(spark, sf_dir, "pages"))
    ).select("page_id", "url", "text", length("text").cast("long").alias("n_chars"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the base PII types."""

    def filter_spans(*pii_types: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*pii_types))

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return detect_pii(_documents(spark, sf_dir)).select(
        "doc_id",
        *(
            size(filter_spans(pii_type)).cast("long").alias(f"n_{pii_type}")
            for pii_type in BASE_PII_TYPES
        ),
        sha2(serialize_spans(filter_spans(*BASE_PII_TYPES)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 75% of the labels."""
    docs = _documents(spark, sf_dir)
    return score_quality(docs, train_corpus_quality_model(docs, sf_dir)).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and the quality rules it fails."""
    base_rule_names = array(*(lit(rule.name) for rule in BASE_RULES))
    return apply_rules(read_corpus_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rule_names).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_documents(spark, sf_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
