"""DuckDB reference SQL for the ``message_logs`` queries that have exact results."""

from riskloom.plans.inputs_sql import (
    BUNDLES_CTE,
    CONFUSION_COUNTS,
    FEATURE_COLUMNS,
    FEATURES,
    MESSAGES_CTE,
    POS_F1,
    PREDICTION_COLUMNS,
    RESPONSES_CTE,
    ROUTED_CTE,
    SCALED_FEATURES_EXPR,
    build_curve_cte,
    build_scored_cte,
    build_statistics_sql,
)

DECODE_HEALTH_MESSAGES = f"""
WITH {MESSAGES_CTE}
SELECT message_id, is_object, label AS diabetes_binary, {FEATURE_COLUMNS}
FROM (SELECT *, numbers AS x FROM decoded)"""

PREPARE_MESSAGE_FEATURES = f"""
WITH {MESSAGES_CTE}, {BUNDLES_CTE}
SELECT message_id,
    (len(places) - len(list_filter(places, lambda p: isfinite(numbers[p]))))::INT AS missing_count,
    list_select(x, places) AS filled, {SCALED_FEATURES_EXPR} AS scaled
FROM messages, bundles WHERE bundle_name = 'logistic_old'"""

FEATURE_DRIFT = f"""
WITH {MESSAGES_CTE}, {RESPONSES_CTE}, baseline AS ({build_statistics_sql("usable", "x")})
SELECT sent_date, feature, count(*) AS message_count,
    count(*) - count(*) FILTER (isfinite(sent)) AS missing_count, avg(served) AS served_mean,
    (avg(served) - mean) / scale AS mean_shift
FROM (
    SELECT sent_date, unnest({FEATURES}) AS feature, unnest(numbers) AS sent, unnest(x) AS served
    FROM messages)
LEFT JOIN baseline USING (feature) GROUP BY sent_date, feature, mean, scale"""

SHADOW_COMPARE_BUNDLES = f"""
WITH {MESSAGES_CTE}, numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS copy FROM messages),
{build_scored_cte("numbered", "forest_live|boosted_next")}
SELECT a.predicted AS live_class, b.predicted AS next_class, count(*) AS message_count,
    count(*) FILTER (a.label = 1) AS labelled_pos, count(*) FILTER (a.label = 0) AS labelled_neg,
    avg(a.prob) AS mean_live_prob, avg(b.prob) AS mean_next_prob
FROM scored a JOIN scored b USING (copy)
WHERE a.bundle_name = 'forest_live' AND b.bundle_name = 'boosted_next' GROUP BY ALL"""

TOP_RISK_PER_SITE = f"""
WITH {MESSAGES_CTE}, {build_scored_cte("messages", "logistic_base")}
SELECT site_id,
    (row_number() OVER (PARTITION BY site_id ORDER BY prob DESC, message_id))::INT AS risk_rank,
    message_id, {PREDICTION_COLUMNS}
FROM (SELECT DISTINCT site_id, message_id, prob, predicted FROM scored) QUALIFY risk_rank <= 10"""

RETUNE_BUNDLE_THRESHOLD = f"""
WITH {MESSAGES_CTE}, labelled AS (SELECT * FROM messages WHERE label IN (0, 1)),
{build_scored_cte("labelled", "logistic_base")}, {build_curve_cte("scored", "bundle_name")}
SELECT bundle_name, tp + fp + fn + tn AS labelled_count,
    threshold AS old_threshold, {POS_F1} AS old_pos_f1,
    coalesce((SELECT first(threshold ORDER BY pos_f1 DESC, place) FROM sweep), 0.5)
        AS new_threshold,
    coalesce((SELECT max(pos_f1) FROM sweep), 0) AS new_pos_f1
FROM bundles, (SELECT {CONFUSION_COUNTS} FROM scored) WHERE bundle_name = 'logistic_base'"""

RESCORE_UPSERT = f"""
WITH {MESSAGES_CTE}, {build_scored_cte("messages", "logistic_old|logistic_base")}
SELECT DISTINCT message_id, sent_date, bundle_name, {PREDICTION_COLUMNS} FROM scored
WHERE bundle_name = if(sent_date < '2025-03-10', 'logistic_old', 'logistic_base')"""

ARCHIVE_PREDICTIONS = f"""
WITH {ROUTED_CTE}
SELECT DISTINCT message_id, sent_at::DATE AS sent_date, predicted::BIGINT AS pred, prob
FROM routed WHERE kind = 'prediction'"""
