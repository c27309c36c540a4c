"""Scaled MinHash (FracMinHash) sketches: the shingle hashes below a fixed fraction of the hash range.

Whether a shingle is sampled depends only on its own hash. A sketch therefore grows with its text,
the sketch of a union is the union of the sketches, and a short text can be detected inside a very
long one. Sketches with very few hashes are padded with the next lowest, so that short texts remain
distinguishable. Implemented entirely with DataFrame functions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from riskloom.functions.execution import let, evaluate_once
from riskloom.llm.columns import sanitize_text, split_on_whitespace
from riskloom.operators.ranking import get_top_n_per_group

SHINGLE_WORDS = 5
SAMPLE_FRACTION = 1 / 8
MIN_HASHES = 8


def _hash_threshold(fraction: float) -> Column:
    if not 0 < fraction <= 1:
        raise ValueError("The fraction must be in (0, 1]")
    return lit(int(fraction * 2**63) - 1)


def _kept(hashes: Column, fraction: float) -> Column:
    """Return sorted, distinct hashes up to the threshold, or at least the ``MIN_HASHES`` lowest."""

    def sample_hashes(hashes: Column) -> Column:
        below_threshold = array_distinct(
            F.filter(hashes, lambda value: value <= _hash_threshold(fraction))
        )
        lowest = F.slice(sort_array(array_distinct(hashes)), 1, MIN_HASHES)
        return let(
            below_threshold,
            lambda sampled: when(size(sampled) >= MIN_HASHES, sampled).otherwise(
                lowest
            ),
        )

    return sort_array(let(hashes, sample_hashes))


def compute_sketch(
    text: Column, fraction: float = SAMPLE_FRACTION, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the sorted, distinct 63-bit word-shingle hashes in the lowest ``fraction`` of the range.

    The ``MIN_HASHES`` lowest hashes are always included. Case and spacing are ignored. A text shorter
    than ``shingle_words`` produces one shingle, and a text with no words produces none.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs a word")

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - shingle_words + 1, lit(1)))
        shingle_hashes = transform(
            starts,
            lambda start: shiftrightunsigned(
                xxhash64(F.slice(words, start, shingle_words)), 1
            ),
        )
        return when(size(words) > 0, shingle_hashes).otherwise(array())

    return _kept(let(split_on_whitespace(lower(text)), hash_shingles), fraction)


def with_sketches(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "sketch",
    fraction: float = SAMPLE_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add the sketch of the full text as ``output_col``, in a single projection.

    Identical texts and duplicate rows get identical sketches. A sketch is empty only if the text is
    null or has no words. Compare and merge sketches using the ``fraction`` they were built with.
    """
    return docs.withColumn(
        output_col,
        evaluate_once(compute_sketch(sanitize_text(text_col), fraction, shingle_words)),
    )


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a string of 16 lowercase hex digits per hash."""
    hex_hashes = transform(hashes, lambda value: lpad(F.hex(value), 16, "0"))
    return lower(array_join(hex_hashes, ""))


def _count_shared_hashes(left: Column, right: Column) -> Column:
    return size(array_intersect(left, right))


def _count_comparable_hashes(hashes: Column, other: Column, fraction: float) -> Column:
    """Count the hashes in the range where the ``other`` sketch contains every hash of its text."""
    upper_bound = when(size(other) < MIN_HASHES, _hash_threshold(1)).otherwise(
        greatest(_hash_threshold(fraction), element_at(other, -1))
    )
    return let(
        upper_bound, lambda bound: size(F.filter(hashes, lambda value: value <= bound))
    )


def estimate_containment(
    query: Column, reference: Column, fraction: float = SAMPLE_FRACTION
) -> Column:
    """Estimate from two sketches the fraction of the query's shingles found in the reference.

    If the query has no comparable hashes, return 1 for identical sketches and 0 otherwise.
    """
    containment = try_divide(
        _count_shared_hashes(query, reference),
        _count_comparable_hashes(query, reference, fraction),
    )
    return coalesce(containment, (query == reference).cast("double"))


def estimate_jaccard_similarity(
    left: Column, right: Column, fraction: float = SAMPLE_FRACTION
) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles. Identical sketches always score 1."""
    total_size = _count_comparable_hashes(
        left, right, fraction
    ) + _count_comparable_hashes(right, left, fraction)
    similarity = let(
        _count_shared_hashes(left, right), lambda shared: shared / (total_size - shared)
    )
    return when(left == right, 1.0).otherwise(similarity)


def merge_sketches(
    left: Column, right: Column, fraction: float = SAMPLE_FRACTION
) -> Column:
    """Return the sketch of the union of two texts' shingles."""
    return _kept(concat(left, right), fraction)


def merge_sketches_by_key(
    df: DataFrame,
    keys: Sequence[str],
    sketch_col: str = "sketch",
    fraction: float = SAMPLE_FRACTION,
) -> DataFrame:
    """Merge the sketches in each group, returning one row per ``hash`` to support any group size."""
    hashes = df.select(*keys, explode(sketch_col).alias("hash"))
    lowest = get_top_n_per_group(hashes, keys, ["hash"], MIN_HASHES, "_rank").drop(
        "_rank"
    )
    within_threshold = col("hash") <= _hash_threshold(fraction)
    return (
        hashes.filter(within_threshold)
        .distinct()
        .union(lowest.filter(~within_threshold))
    )
