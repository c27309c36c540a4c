"""Threshold-based quality rules, compiled into a single projection of DataFrame functions."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    get,
    least,
    length,
    lit,
    lower,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from riskloom.functions.execution import let
from riskloom.llm.columns import sanitize_text, with_struct_fields, split_on_whitespace

REPEAT_WINDOW_WORDS = 8

# The most common function words in each language.
STOP_WORDS = {
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "en": "a and are as at be by for from have in is it of on that the this to was with",
    "es": "a al con de del el en es la las lo los no para por que se su un una y",
    "fr": "à au dans de des du en est et il la le les pas par pour que qui sur un une",
}
ALL_STOP_WORDS = tuple(
    sorted({word for words in STOP_WORDS.values() for word in words.split()})
)


class QualityRule(NamedTuple):
    """Inclusive bounds on a ``text_counts`` field, or on its ratio to the field ``per``."""

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None


BASE_RULES = (
    QualityRule("length", "n_words", at_least=20),
    QualityRule("repeated_words", "n_repeat_words", per="n_words", at_most=0.3),
)
DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", at_least=2.5, at_most=12),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("stop_words", "n_stop_words", per="n_words", at_least=0.02),
    QualityRule("letterless_words", "n_letterless_words", per="n_words", at_most=0.3),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


def _count_matching(items: Column, condition: Callable[[Column], Column]) -> Column:
    return size(F.filter(items, condition))


def _find_duplicate_window_starts(windows: Column) -> Column:
    """Return the sorted start positions of duplicate windows in a sorted (text, start) array."""

    def is_duplicate(window: Column, index: Column) -> Column:
        prev_text, next_text = (
            get(windows, index + offset)["text"] for offset in (-1, 1)
        )
        return (window["text"] == prev_text) | (window["text"] == next_text)

    return sort_array(F.filter(windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the given sorted start positions."""
    width = lit(REPEAT_WINDOW_WORDS)
    increments = transform(
        starts, lambda start, index: least(start - get(starts, index - 1), width)
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate windows (n-grams), found by sorting the windows."""
    starts = sequence(lit(1), size(words) - REPEAT_WINDOW_WORDS + 1)

    def slice_window(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW_WORDS)

    def build_window_struct(start: Column) -> Column:
        return struct(
            array_join(slice_window(start), " ").alias("text"), start.alias("start")
        )

    hashes = transform(starts, lambda start: xxhash64(slice_window(start)))
    duplicate_starts = let(
        sort_array(transform(starts, build_window_struct)),
        _find_duplicate_window_starts,
    )
    return (
        when(size(words) <= REPEAT_WINDOW_WORDS, 0)
        # Distinct hashes imply distinct windows, so most texts skip the sort.
        .when(size(array_distinct(hashes)) == size(starts), 0).otherwise(
            let(duplicate_starts, _count_covered_words)
        )
    )


def text_counts(text: Column, stop_words: Sequence[str] = ALL_STOP_WORDS) -> Column:
    """Return a struct of the counts that quality rules can check. Blank lines are ignored."""

    def build_counts(words: Column, lines: Column) -> Column:
        values = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stop_words": _count_matching(
                words, lambda word: lower(word).isin(list(stop_words))
            ),
            "n_letterless_words": _count_matching(
                words, lambda word: ~word.rlike(r"\p{L}")
            ),
            "n_lines": size(lines),
            "n_bullet_lines": _count_matching(
                lines, lambda line: line.rlike(r"\A\s*+[-*•‣◦]\s")
            ),
            "n_ellipsis_lines": _count_matching(
                lines, lambda line: line.rlike(r"(\.\.\.|…)\s*+\z")
            ),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        split_on_whitespace(text),
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def failed_rules(counts: Column, rules: Sequence[QualityRule]) -> Column:
    """Return the names of the rules that ``counts`` fails. Ratios with a zero denominator pass."""

    def evaluate_rule(rule: QualityRule) -> Column:
        value = try_divide(counts[rule.count], counts[rule.per] if rule.per else lit(1))
        return when(
            (value < lit(rule.at_least)) | (value > lit(rule.at_most)), rule.name
        )

    return array_compact(array(*map(evaluate_rule, rules))).cast("array<string>")


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    text: str = "text",
    stop_words: Sequence[str] = ALL_STOP_WORDS,
) -> DataFrame:
    """Add the full text's ``text_counts``, its ``failed_rules``, and ``kept`` (no rule failed).

    Null or empty text has counts of 0, so it fails the default length rule. Duplicate rows are
    evaluated independently. The default stop words cover English, French, German and Spanish.
    Needs no shuffle and takes O(n log n) time for a text of n words.
    """
    with_counts = with_struct_fields(
        docs, let(sanitize_text(text), lambda text: text_counts(text, stop_words))
    )
    required_columns = {
        name for rule in rules for name in (rule.count, rule.per) if name
    }
    evaluated = with_counts.withColumn(
        "failed_rules", failed_rules(struct(*sorted(required_columns)), rules)
    )
    return evaluated.withColumn("kept", size("failed_rules") == 0)
