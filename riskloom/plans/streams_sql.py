"""DuckDB SQL that reproduces the final output of the ``streams`` jobs that involve no training."""

from riskloom.plans.inputs_sql import (
    CONFUSION_COUNTS,
    FEATURE_COLUMNS,
    MESSAGES_CTE,
    METRICS,
    PREDICTION_COLUMNS,
    RECORDS_CTE,
    PREDICTION_LINE_EXPR,
    ROUTED_CTE,
    build_scored_cte,
    build_statistics_sql,
)

_DISPLAY = """message_id, predicted AS pred, if(predicted = 1, 'DIABETES', 'NO_DIABETES') AS label,
    round(prob, 4) AS prob"""

SCORE_MESSAGE_STREAM = f"""
WITH {MESSAGES_CTE}, {build_scored_cte("messages", "forest_live")}
SELECT message_id, {FEATURE_COLUMNS}, {PREDICTION_COLUMNS} FROM scored"""

SCORE_STREAM_TWO_SINKS = f"""
WITH {MESSAGES_CTE}, {build_scored_cte("messages", "logistic_base")}
SELECT 'display' AS sink, {_DISPLAY} FROM scored
UNION ALL SELECT 'messages', message_id, predicted, NULL, prob FROM scored"""

CONSOLE_PREVIEW = f"""
WITH {MESSAGES_CTE}, {build_scored_cte("messages", "logistic_base")} SELECT {_DISPLAY} FROM scored"""

STREAM_LABEL_ONLY_MODEL = f"""
WITH {MESSAGES_CTE}, {build_scored_cte("messages", "svm_margin")}
SELECT message_id, predicted::DOUBLE AS predicted_diabetes, false AS has_prob_key FROM scored"""

STREAM_QUARANTINE_INVALID = f"""
WITH {MESSAGES_CTE}, {build_scored_cte("messages", "logistic_base")}
SELECT message_id, 'scored' AS status, missing_count, {PREDICTION_COLUMNS} FROM scored
WHERE missing_count = 0
UNION ALL
SELECT message_id, if(is_object, 'incomplete', 'malformed'), missing_count, NULL, NULL FROM messages
WHERE missing_count > 0"""

CONSUME_PREDICTIONS = f"""
WITH {ROUTED_CTE}
SELECT message_id, kind, if(kind = 'prediction', {PREDICTION_LINE_EXPR}, body) AS line FROM routed"""

SERVE_SURVEY_FILES = f"""
WITH {RECORDS_CTE},
published AS (
    SELECT line_id,
        list_transform(range(2, 23), lambda i: if(isfinite(numbers[i]), numbers[i], 0)) AS x
    FROM records WHERE len(cells) <= 22),
{build_scored_cte("published", "boosted_next")}
SELECT line_id, {PREDICTION_COLUMNS}, {PREDICTION_LINE_EXPR} AS line FROM scored"""

STREAM_LIVE_METRICS = f"""
WITH {MESSAGES_CTE}, {build_scored_cte("messages", "logistic_base")}
SELECT sent_date, {CONFUSION_COUNTS}, {METRICS} FROM scored WHERE label IN (0, 1) GROUP BY sent_date"""

STREAM_SITE_QUALITY = f"""
WITH {MESSAGES_CTE}
SELECT site_id, count(*) AS message_count, count(*) FILTER (missing_count = 0) AS complete_count,
    count(*) FILTER (is_object AND missing_count > 0) AS incomplete_count,
    count(*) FILTER (NOT is_object) AS malformed_count, sum(missing_count)::BIGINT AS filled_values,
    max(sent_at) FILTER (missing_count > 0) AS last_bad_at
FROM messages GROUP BY site_id"""

STREAM_SCALER_STATS = f"""
WITH {MESSAGES_CTE}
SELECT feature, row_count AS value_count, mean, scale FROM ({build_statistics_sql("messages", "numbers")})"""

STREAM_HOURLY_PREDICTIONS = f"""
WITH {ROUTED_CTE}
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS message_count,
    count(*) FILTER (kind = 'prediction') AS prediction_count,
    count(*) FILTER (kind = 'prediction' AND predicted = 1) AS positive_count,
    positive_count / nullif(prediction_count, 0) AS positive_share,
    avg(prob) FILTER (kind = 'prediction') AS mean_prob
FROM routed GROUP BY hour_start"""
