"""Mix sources to target weights by Poisson resampling, using only DataFrame functions."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    create_map,
    explode,
    floor,
    greatest,
    length,
    lit,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from riskloom.functions.execution import let, evaluate_once
from riskloom.llm.columns import hash_join_key, unpack_columns, sanitize_text
from riskloom.operators.lookups import join_lookup
from riskloom.storage import checkpoint

# Beyond this many standard deviations from the mean, tail probability is below double precision.
_TAIL_STDDEVS = 9


def _poisson_count_range(rate: Column) -> Column:
    radius = _TAIL_STDDEVS * sqrt(rate)
    return sequence(
        greatest(floor(rate - radius), lit(0)), ceil(rate + radius) + 2 * _TAIL_STDDEVS
    )


def _accumulate_poisson_mass(rate: Column, threshold: Column) -> Column:
    """Sum Poisson probability masses, scaling the first to 1 to avoid underflow in e^-rate.

    Returns their ``total`` and the first ``count`` where the running total exceeds ``threshold``.
    """

    def build_state(mass: Column, total: Column, count: Column) -> Column:
        return struct(mass.alias("mass"), total.alias("total"), count.alias("count"))

    def update_state(acc: Column, count: Column) -> Column:
        total = acc["total"] + acc["mass"]
        quantile = coalesce(acc["count"], when(total > threshold, count))
        return build_state(acc["mass"] * rate / (count + 1), total, quantile)

    initial_state = build_state(lit(1.0), lit(0.0), lit(None).cast("long"))
    return aggregate(_poisson_count_range(rate), initial_state, update_state)


def poisson_quantile(probability: Column, rate: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds ``probability``, a value in [0, 1)."""
    threshold = probability * _accumulate_poisson_mass(rate, lit(0.0))["total"]
    return let(
        threshold, lambda threshold: _accumulate_poisson_mass(rate, threshold)["count"]
    )


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    source_col: str = "source",
    size: Column | None = None,
) -> DataFrame:
    """Return (source, size, target_share, rate), where ``rate`` is expected copies per document.

    Shares are measured by ``size``, which defaults to the character length of ``text``. Null or
    negative sizes count as 0. Shares are proportional to ``weights`` if given, with 0 for unlisted
    sources, and otherwise to each source's size raised to 1 / ``temperature``. The target size is
    ``epochs`` times the corpus size. Null is treated as a separate source. The weight of a missing
    or empty source is redistributed to the others.
    """
    if (
        temperature <= 0
        or epochs < 0
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "Weights and epochs cannot be negative, and temperature must be positive"
        )
    size = length(sanitize_text("text")) if size is None else size
    weight = F.pow("size", 1 / temperature)
    if weights is not None:
        entries = chain.from_iterable(
            (name, float(value)) for name, value in weights.items()
        )
        weight_map = create_map(*map(lit, entries)).cast("map<string, double>")
        weight = zeroifnull(weight_map[col("source").cast("string")])
    source_stats = checkpoint(
        docs.groupBy(col(source_col).alias("source"))
        .agg(F.sum(greatest(size, lit(0))).alias("size"))
        .withColumn("weight", when(col("size") > 0, weight).otherwise(0.0))
    )
    total_size, total_weight = source_stats.agg(F.sum("size"), F.sum("weight")).first()
    target_share = col("weight") / (total_weight or 1.0)
    rate = zeroifnull(
        try_divide(target_share * (epochs * float(total_size or 0)), "size")
    )
    return source_stats.select(
        "source", "size", target_share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    seed: int = 0,
    source_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times and shuffle the result globally.

    ``rates`` comes from ``compute_sampling_rates``; documents whose source is missing from it are
    dropped. Adds the source's ``rate``, a zero-based ``copy`` index, and the ``shuffle_key`` that
    the result is sorted by. Sampling uses a hash of the seed, id and text, so it is deterministic
    across partitionings and retries. Null ids and texts are hashed like other values, and
    duplicate rows all get the same copy count.
    """
    hashed_docs = docs.select(
        struct("*").alias("doc"),
        hash_join_key(col(source_col)).alias("key"),
        xxhash64(lit(seed), id_col, text_col).alias("ticket"),
    )
    rate_lookup = rates.select(hash_join_key(col("source")).alias("key"), "rate")
    num_copies = poisson_quantile(
        shiftrightunsigned("ticket", 11) / 2.0**53, col("rate")
    )
    copies = (
        join_lookup(hashed_docs, rate_lookup, ["key"])
        .withColumn("count", evaluate_once(num_copies))
        .filter(col("count") > 0)
        .withColumn("copy", explode(sequence(lit(0), col("count") - 1)))
        .withColumn("shuffle_key", xxhash64("ticket", "copy"))
        # Duplicate rows share a shuffle key. Break ties by input partition id to reduce sort skew.
        .withColumn("origin", spark_partition_id())
        .orderBy("shuffle_key", "origin")
    )
    return unpack_columns(copies, "doc", struct("rate", "copy", "shuffle_key"))
