"""Near-duplicate document detection using SimHash fingerprints and vantage-point trees."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, struct, xxhash64

from riskloom.llm.columns import sanitize_text
from riskloom.llm.components import connected_components
from riskloom.llm.staging import materialize
from riskloom.llm.vantage_trees import find_neighbor_edges
from riskloom.llm.workers import batch_udf
from riskloom.operators.lookups import join_lookup

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
HASH_SEED = 42

# The largest batch that cannot overflow the uint16 per-bit counts.
_SHINGLES_PER_BATCH = 2**16 - 1


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    while batch := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bit_counts += (
            np.unpackbits(np.frombuffer(batch, np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
    majority_bits = np.packbits(2 * bit_counts > len(words) - width + 1)
    return int.from_bytes(majority_bits.tobytes(), "big", signed=True)


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bits set in more than half of the word shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. Text shorter than one
    shingle is treated as a single shingle, and text with no words has fingerprint 0.
    """

    @batch_udf("long")
    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return fingerprint_batch(coalesce(text, lit("")).cast("binary"))


def _assign_duplicate_groups(
    docs: DataFrame, doc_id: str, text: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return (id, digest, fingerprint, group) per row, searching each distinct fingerprint once."""
    content = sanitize_text(text)
    fingerprints = docs.select(
        col(doc_id).alias("id"),
        xxhash64(content).alias("digest"),
        simhash(content, shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    distinct_fingerprints = materialize(
        fingerprints.select("fingerprint").distinct(), "fingerprints"
    )
    roots = connected_components(
        find_neighbor_edges(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    return join_lookup(fingerprints, roots, ["fingerprint"], how="left").select(
        *fingerprints.columns, coalesce("root", "fingerprint").alias("group")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return (id, fingerprint, component_id) per row, labelling each component by its smallest id.

    Fingerprints within Hamming distance ``max_distance`` are connected, and the search is exact.
    Null and empty texts have fingerprint 0, which is matched like any other. Rows with a null id
    are grouped but do not determine the component id. Duplicate rows are kept. No text is shuffled.
    """
    members = _assign_duplicate_groups(docs, doc_id, text, shingle_words, max_distance)
    group_stats = members.groupBy("group").agg(
        F.min("id").alias("first"), count("*").alias("size")
    )
    with_group_stats = join_lookup(
        members, group_stats.filter(col("size") > 1), ["group"], how="left"
    )
    return with_group_stats.select(
        col("id").alias(doc_id),
        "fingerprint",
        coalesce("first", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each group from ``find_near_duplicate_groups``.

    Null ids sort last. Ties on id are broken by a hash of the text, and any remaining ties
    arbitrarily. The texts are shuffled once, by id.
    """
    members = _assign_duplicate_groups(docs, doc_id, text, shingle_words, max_distance)
    representative = F.min(struct(col("id").isNull(), "id", "digest")).alias("first")
    groups = members.groupBy("group").agg(representative)
    representative_keys = groups.select(concat_ws(":", "first.id", "first.digest"))
    join_key = concat_ws(":", doc_id, xxhash64(sanitize_text(text)))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return (
        docs.select(struct("*").alias("doc"), join_key.alias("key"))
        .withColumn("place", row_number)
        .filter(col("place") == 1)
        .join(representative_keys.toDF("key").hint("merge"), "key", "left_semi")
        .select("doc.*")
    )
