"""DuckDB reference SQL for the ``scoring`` queries."""

from riskloom.plans.inputs_sql import (
    BUNDLES_CTE,
    CONFUSION_COUNTS,
    FEATURES,
    METRICS,
    POS_F1,
    PREDICTION_COLUMNS,
    RESPONSES_CTE,
    build_scored_cte,
)

BUNDLE_LOAD = f"""
WITH {BUNDLES_CTE}
SELECT bundle_name, (generate_subscripts(features, 1) - 1)::INT AS feature_no,
    unnest(features) AS feature, unnest(means) AS mean, unnest(scales) AS scale, threshold
FROM bundles"""

STANDARDIZE_ZERO_SCALE = f"""
WITH {RESPONSES_CTE}, {BUNDLES_CTE}
SELECT response_id, list_transform(places,
    lambda p, i: if(scaler_scale[i] = 0, 0, (x[p] - means[i]) / scales[i])) AS scaled
FROM responses, bundles WHERE bundle_name = 'logistic_old'"""

SCORE_TABLE_LOGISTIC = f"""
WITH {RESPONSES_CTE}, {build_scored_cte("responses", "logistic_base")}
SELECT response_id, {PREDICTION_COLUMNS} FROM scored"""

SCORE_TABLE_FOREST = f"""
WITH {RESPONSES_CTE}, {build_scored_cte("responses", "forest_live")}
SELECT response_id, {PREDICTION_COLUMNS} FROM scored"""

SCORE_TABLE_BOOSTED = f"""
WITH {RESPONSES_CTE}, {build_scored_cte("responses", "boosted_next")}
SELECT response_id, margin, {PREDICTION_COLUMNS} FROM scored"""

SCORE_MARGIN_SIGMOID = f"""
WITH {RESPONSES_CTE}, {build_scored_cte("responses", "svm_margin")}
SELECT response_id, margin, prob AS score, (prob >= 0.5)::INT AS predicted FROM scored"""

EVALUATE_SAVED_BUNDLES = f"""
WITH {RESPONSES_CTE}, {build_scored_cte("usable", ".*")}
SELECT bundle_name, min(bundles.threshold) FILTER (bundles.model_kind != 'linear_svm') AS threshold,
    {CONFUSION_COUNTS}, {METRICS}
FROM bundles LEFT JOIN scored USING (bundle_name) GROUP BY bundle_name"""

ZERO_FILL_SENSITIVITY = f"""
WITH {RESPONSES_CTE},
variants AS (
    SELECT response_id, label, {FEATURES}[blank] AS blanked,
        list_transform(x, lambda v, i: if(i = blank, 0, v)) AS x
    FROM usable, range(22) AS blanks(blank)),
{build_scored_cte("variants", "logistic_base")},
changes AS (
    SELECT blanked AS feature, label, predicted,
        predicted - max(predicted) FILTER (blanked IS NULL) OVER response AS turn,
        prob - max(prob) FILTER (blanked IS NULL) OVER response AS change
    FROM scored WINDOW response AS (PARTITION BY response_id))
SELECT feature, turned_positive, turned_negative, mean_prob_change, {POS_F1} AS pos_f1
FROM (
    SELECT feature, count(*) FILTER (turn = 1) AS turned_positive,
        count(*) FILTER (turn = -1) AS turned_negative, avg(change) AS mean_prob_change, {CONFUSION_COUNTS}
    FROM (SELECT unnest(features) AS feature FROM bundles WHERE bundle_name = 'logistic_base')
    LEFT JOIN changes USING (feature) GROUP BY feature)"""

BOOSTING_ROUND_LOSSES = f"""
WITH {RESPONSES_CTE}, {build_scored_cte("usable", "boosted_next")},
staged AS (
    SELECT tree_no, label, base + sum(leaf) OVER (PARTITION BY input ORDER BY tree_no) AS margin,
        (1 / (1 + exp(-margin)) >= threshold)::INT AS predicted
    FROM leaves JOIN inputs USING (input))
SELECT tree_no, log_loss, {POS_F1} AS pos_f1
FROM (
    SELECT tree_no, avg(ln(1 + exp((1 - 2 * label) * margin))) AS log_loss, {CONFUSION_COUNTS}
    FROM staged GROUP BY tree_no)"""
