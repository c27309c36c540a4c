"""BPE encoding with a distinct-word lookup table, and decoding with a token piece lookup table.

Spark splits the texts into words and stores them in dictionary-encoded blocks. Each distinct word
in the corpus is encoded once, and its ids are joined back to its position in each block. This
avoids shuffling texts or tokens, and limits skew because a hot word has only one row per block.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    expr,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    size,
    struct,
)
from pyspark.sql.types import StructType

from riskloom.llm import blocks
from riskloom.llm.columns import unpack_columns, sanitize_text
from riskloom.llm.staging import materialize, materialize_bucketed
from riskloom.llm.vocabulary import Vocabulary, split_words
from riskloom.llm.workers import batch_udf, release_memory, with_memory_release

MAX_BROADCAST_BYTES = 64 * 2**20

# Per-row overhead of a broadcast hash table, excluding the word (stored twice) and its ids.
_ROW_OVERHEAD_BYTES = 96

# Blocks are few and large. Using more buckets than shuffle partitions makes collisions rare.
_BLOCK_SPREAD_FACTOR = 4

Batches = Iterator[pa.RecordBatch]


def _build_word_table(
    word_positions: DataFrame, vocabulary: Vocabulary, num_buckets: int
) -> DataFrame:
    """Return (word, count, ids) per distinct word, where ``count`` is how many blocks contain it."""

    @batch_udf("array<int>")
    def encode_words(words: pa.Array) -> pa.Array:
        ids, counts = vocabulary.encode(words.to_numpy(False))
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(counts)).astype(np.int32), ids
        )

    word_counts = (
        word_positions.select("word")
        .repartition(num_buckets, "word")
        .groupBy("word")
        .count()
    )
    return materialize_bucketed(
        word_counts.withColumn("ids", encode_words("word")),
        "word",
        num_buckets,
        "words",
    )


def _frequent_words_filter(word_table: DataFrame, max_bytes: int) -> Column:
    """Return a predicate that selects the most frequent words that fit in ``max_bytes``."""
    frequency_bin = floor(8 * log2("count"))
    row_bytes = (
        2 * octet_length("word").cast("long") + 4 * size("ids") + _ROW_OVERHEAD_BYTES
    )
    bin_sizes = word_table.groupBy(frequency_bin).agg(F.sum(row_bytes)).collect()
    for bin_id, bin_bytes in sorted(bin_sizes, reverse=True):
        max_bytes -= bin_bytes
        if max_bytes < 0:
            return frequency_bin > bin_id
    return lit(True)


def _encode(
    split_docs: DataFrame,
    vocabulary: Vocabulary,
    max_broadcast_bytes: int,
    transform_batches: Callable[[Batches], Batches],
    schema: StructType | str,
) -> DataFrame:
    """Encode (row, words) into (row, ids) batches and apply ``transform_batches`` to them."""
    num_buckets = int(split_docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    word_blocks = split_docs.mapInArrow(
        with_memory_release(blocks.word_blocks), blocks.WORD_BLOCK_SCHEMA
    )
    indexed_blocks = word_blocks.withColumn("block", monotonically_increasing_id())
    word_positions = materialize_bucketed(
        indexed_blocks, "block", _BLOCK_SPREAD_FACTOR * num_buckets, "blocks"
    ).select("block", "rows", "numbers", posexplode("words").alias("position", "word"))
    word_table = _build_word_table(word_positions, vocabulary, num_buckets)
    is_frequent = _frequent_words_filter(word_table, max_broadcast_bytes)
    frequent_words = broadcast(word_table.filter(is_frequent))
    rare_words = word_positions.join(frequent_words, "word", "left_anti").join(
        word_table.hint("merge"), "word"
    )
    rare_words = materialize(
        rare_words.select("block", "position", "ids"), "rare-words"
    )

    # Attach each block's payload to its first word only. It stays in the task that reads its bucket.
    payload_cols = (
        expr(f"if(position = 0, {name}, NULL) AS {name}")
        for name in ("rows", "numbers")
    )
    local_words = (
        word_positions.select("block", "position", "word", *payload_cols)
        .join(frequent_words.select("word", "ids"), "word", "left")
        .filter("position = 0 OR ids IS NOT NULL")
        .drop("word")
    )

    def assemble_block(local_table: pa.Table, shuffled_table: pa.Table) -> pa.Table:
        encoded = pa.Table.from_batches(
            transform_batches(blocks.iter_encoded_batches(local_table, shuffled_table))
        )
        release_memory()
        return encoded

    return (
        local_words.groupBy("block")
        .cogroup(rare_words.groupBy("block"))
        .applyInArrow(assemble_block, schema)
    )


def _decode(
    token_blocks: DataFrame, vocabulary: Vocabulary, encoded_schema: StructType
) -> DataFrame:
    """Decode token blocks to (row, ids, text). The broadcast join preserves each block's row order."""
    pieces = vocabulary.pieces()
    piece_table = pa.table(
        {"id": pa.array(list(pieces), pa.int32()), "piece": list(pieces.values())}
    )
    return (
        token_blocks.selectExpr(
            "rows", "size(ids) AS size", "posexplode_outer(ids) AS (place, id)"
        )
        .selectExpr("id", "if(place < size - 1, NULL, rows) AS rows")
        .join(
            broadcast(token_blocks.sparkSession.createDataFrame(piece_table)),
            "id",
            "left",
        )
        .selectExpr("id", "coalesce(piece, X'') AS piece", "rows")
        .mapInArrow(
            with_memory_release(blocks.decoded_rows),
            StructType([*encoded_schema]).add("text", "string"),
        )
    )


def _split_documents(docs: DataFrame, text_col: str) -> DataFrame:
    """Split documents into (row, words), blanking the row's text to avoid storing it twice."""
    row = struct("*").withField(text_col, lit(""))
    return docs.select(
        row.alias("row"), split_words(sanitize_text(text_col)).alias("words")
    )


def _encoded_schema(df: DataFrame) -> StructType:
    return df.select("row", lit(None).cast("array<int>").alias("ids")).schema


def encode(
    docs: DataFrame,
    tokenizer_file: str,
    text_col: str = "text",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Replace the text column with ``ids``, the token ids of the full text.

    No truncation or padding is applied and no special tokens are added, but a special token that
    appears in the text gets its id. Null or empty text has no ids. All rows, including duplicates,
    are preserved.

    The most frequent words are broadcast, up to ``max_broadcast_bytes``, and only the positions of
    the remaining words are shuffled. The limit affects performance, never the result.
    """
    split_docs = _split_documents(docs, text_col)
    vocabulary = Vocabulary(tokenizer_file)
    encoded = _encode(
        split_docs, vocabulary, max_broadcast_bytes, iter, _encoded_schema(split_docs)
    )
    return unpack_columns(encoded, "row", struct("ids")).drop(text_col)


def decode(
    encoded: DataFrame,
    tokenizer_file: str,
    ids_col: str = "ids",
    output_col: str = "text",
) -> DataFrame:
    """Decode token ids, including special tokens, into the text column ``output_col``.

    Null or empty arrays decode to an empty string, null or unknown ids are skipped, and invalid
    UTF-8 becomes U+FFFD. Each block's distinct ids are joined to the broadcast piece table.
    """
    non_null_ids = coalesce(array_compact(col(ids_col).cast("array<int>")), array())
    rows = encoded.select(struct("*").alias("row"), non_null_ids.alias("ids"))
    token_blocks = rows.mapInArrow(
        with_memory_release(blocks.token_blocks), blocks.TOKEN_BLOCK_SCHEMA
    )
    decoded = _decode(token_blocks, Vocabulary(tokenizer_file), _encoded_schema(rows))
    return unpack_columns(decoded, "row", struct(col("text").alias(output_col)))


def round_trip(
    docs: DataFrame,
    tokenizer_file: str,
    text_col: str = "text",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Encode and then decode documents, keeping the ids in token blocks between the two steps."""
    split_docs = _split_documents(docs, text_col)
    vocabulary = Vocabulary(tokenizer_file)
    token_blocks = _encode(
        split_docs,
        vocabulary,
        max_broadcast_bytes,
        blocks.token_blocks,
        blocks.TOKEN_BLOCK_SCHEMA,
    )
    decoded = _decode(token_blocks, vocabulary, _encoded_schema(split_docs))
    return unpack_columns(decoded, "row", struct("ids", col("text").alias(text_col)))
