"""Exact token counts, using vectorized BPE merges over batches of pre-tokens."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.functions.execution import evaluate_once
from riskloom.llm.columns import sanitize_text
from riskloom.llm.vocabulary import Vocabulary, split_words
from riskloom.llm.workers import batch_udf

_WORDS_PER_MERGE_BATCH = 20_000


def _count_batch(texts: pa.ListArray, vocabulary: Vocabulary) -> np.ndarray:
    words = texts.flatten().dictionary_encode()
    counts = np.zeros(len(words.dictionary), np.int32)
    for start in range(0, len(counts), _WORDS_PER_MERGE_BATCH):
        chunk = slice(start, start + _WORDS_PER_MERGE_BATCH)
        _, counts[chunk] = vocabulary.encode(words.dictionary[chunk].to_numpy(False))
    # Every text has at least one word (possibly the empty string), so no reduceat segment is empty.
    offsets = texts.offsets.to_numpy()
    return np.add.reduceat(counts[words.indices.to_numpy()], offsets[:-1] - offsets[0])


def count_tokens(
    docs: DataFrame, tokenizer_file: str, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the number of byte-level BPE tokens in the full text.

    There is no truncation or padding, and no special tokens are added; a special token that appears
    in the text counts as one. Null or empty text has zero tokens. Duplicate rows are each counted.

    No shuffle is needed. The distinct words of each Arrow batch are pre-tokenized and merged as
    ragged arrays (see ``ragged_merging``), so memory use scales with the batch or the longest text.
    """
    vocabulary = Vocabulary(tokenizer_file)

    @batch_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        return pa.array(_count_batch(texts, vocabulary), pa.int64())

    return docs.withColumn(
        "n_tokens",
        evaluate_once(count_tokens_udf(split_words(sanitize_text(text_col)))),
    )
