"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

from riskloom.llm.quality_rules import ALL_STOP_WORDS

RULE_VERDICTS = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)),
            lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS stretch
    FROM placed
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(stretch) = 8
    QUALIFY count(*) OVER (PARTITION BY doc_id, stretch) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT inside) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS inside FROM repeated) GROUP BY doc_id
), judged AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered.n, 0) AS n_repeat_words,
        nullif(n_words, 0) AS per_word, nullif(len(lines), 0) AS per_line,
        len(list_filter(words, lambda w: lower(w) IN {ALL_STOP_WORDS})) AS stop_words,
        len(list_filter(words, lambda w: NOT regexp_matches(w, '\pL'))) AS letterless,
        len(list_filter(lines, lambda l: regexp_matches(l, '^\s*[-*•‣◦]\s'))) AS bullets,
        len(list_filter(lines, lambda l: regexp_matches(l, '(\.\.\.|…)\s*$'))) AS ellipses,
        concat_ws(',',
            if(n_words < 20, 'length', NULL),
            if(100 * n_repeat_words > 30 * n_words, 'repeated_words', NULL),
            if(word_chars / per_word NOT BETWEEN 2.5 AND 12, 'word_length', NULL),
            if(n_symbols / per_word > 0.1, 'symbols', NULL),
            if(stop_words / per_word < 0.02, 'stop_words', NULL),
            if(letterless / per_word > 0.3, 'letterless_words', NULL),
            if(n_dup_lines / per_line > 0.5, 'repeated_lines', NULL),
            if(bullets / per_line > 0.9, 'bullet_lines', NULL),
            if(ellipses / per_line > 0.3, 'ellipsis_lines', NULL)) AS failed_rules
    FROM texts LEFT JOIN covered USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    failed_rules = '' AS kept, failed_rules
FROM judged
"""
