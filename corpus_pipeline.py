"""Turn raw documents into shuffled training tokens: filter, deduplicate, redact, mix and encode.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Results
are materialized to shared storage, so executor loss never recomputes an earlier stage. Null text
is treated as empty, extra columns are passed through, and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from riskloom.llm import bpe
from riskloom.llm.columns import unpack_columns
from riskloom.llm.mixing import mix_sources, compute_sampling_rates
from riskloom.llm.pii import detect_pii
from riskloom.llm.quality_classifier import score_quality
from riskloom.llm.queries import (
    TRAINING_TOKENIZER,
    train_corpus_quality_model,
    read_corpus_table,
    with_digests,
)
from riskloom.llm.simhash import drop_near_duplicates
from riskloom.llm.staging import materialize
from riskloom.llm.vocabulary import tokenizer_path
from riskloom.session import session_builder, repartition_if_small
from riskloom.sources.tables import write_table


def _packed(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a ``doc`` struct to avoid output name collisions."""
    return docs.select(struct("*").alias("doc"), *columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier.

    Empty texts are kept if most labelled ones are kept.
    """
    scored_df = score_quality(
        _packed(docs, "text"), train_corpus_quality_model(docs, sf_dir)
    )
    return scored_df.filter(col("predicted") == 1).select("doc.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest ``doc_id`` in each group.

    A group consists of near duplicates, exact duplicate rows or empty texts.
    """
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` where redacted, keeping all rows."""
    pii_df = detect_pii(_packed(docs, "text"))
    n_chars = when(size("spans") > 0, length("redacted")).otherwise(col("doc.n_chars"))
    return unpack_columns(
        pii_df, "doc", struct(col("redacted").alias("text"), n_chars.alias("n_chars"))
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample and shuffle documents, upweighting small sources. Copies keep their ``doc_id``."""
    packed_df = _packed(docs, "doc_id", "text", "source")
    return mix_sources(packed_df, compute_sampling_rates(docs)).select("doc.*")


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add BPE token ``ids`` to each row, along with digests of the ids and the decoded text.

    The encoder keeps blocks of rows contiguous and in order, so the output stays shuffled.
    """
    return with_digests(bpe.round_trip(docs, tokenizer_path(TRAINING_TOKENIZER)))


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pii", redact_personal_data),
    ("source_mixing", mix_to_target_weights),
    ("bpe_encode_decode", encode_and_decode),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the ``documents`` table in the ``sf_dir`` directory."""
    docs = repartition_if_small(read_corpus_table(spark, sf_dir, "documents"))
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder to write")
    args = parser.parse_args()
    write_table(run_pipeline(session_builder().getOrCreate(), args.tables), args.output)


if __name__ == "__main__":
    main()
