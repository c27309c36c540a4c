"""Propagate document labels to the web pages that contain those documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    lit,
    octet_length,
    replace,
    split,
    struct,
    transform,
    trim,
)

from riskloom.functions.execution import evaluate_once
from riskloom.llm.columns import hash_join_key, sanitize_text
from riskloom.operators.lookups import join_lookup

# Entities produced by HTML-escaping plain text, in the order they must be unescaped.
_HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#x27;": "'",
    "&#39;": "'",
    "&amp;": "&",
}


def _longest_passage(passages: Column) -> Column:
    trimmed = transform(passages, lambda passage: trim(passage))
    with_lengths = transform(
        trimmed, lambda text: struct(octet_length(text), text.alias("text"))
    )
    return array_max(with_lengths)["text"]


def page_outcomes(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return (url, good) for pages whose longest passage is a labelled document's longest line.

    A document is good if it has quality 1 and is not toxic. If several documents match a passage,
    ``good`` is their mean. Pages with no text or no matching document are dropped.
    """
    is_good = (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    doc_labels = labels.groupBy("doc_id").agg(avg(is_good.cast("double")).alias("good"))
    longest_line = _longest_passage(split(sanitize_text("text"), "\n"))
    passage_labels = (
        join_lookup(
            docs.select("doc_id", hash_join_key(longest_line).alias("passage")),
            doc_labels,
            ["doc_id"],
        )
        .groupBy("passage")
        .agg(avg("good").alias("good"))
    )

    passage = _longest_passage(split(sanitize_text("html"), "<[^<>]*>|\n"))
    for entity, character in _HTML_ENTITIES.items():
        passage = replace(passage, lit(entity), lit(character))
    page_passages = pages.select(
        "url", evaluate_once(hash_join_key(passage)).alias("passage")
    )
    non_empty_pages = page_passages.filter(col("passage") != hash_join_key(lit("")))
    return join_lookup(non_empty_pages, passage_labels, ["passage"]).select(
        "url", "good"
    )
