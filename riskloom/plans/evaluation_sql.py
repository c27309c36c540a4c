"""DuckDB reference SQL for the ``evaluation`` queries that have exact results."""

from riskloom.plans.inputs_sql import CONFUSION_COUNTS, METRICS, build_curve_cte

_SCORES = f"""
scores AS (
    SELECT *, coalesce(prob >= 0.5 AND NOT isnan(prob), false)::INT AS predicted
    FROM run_scores WHERE label IN (0, 1)),
validation AS (SELECT * FROM scores WHERE stage = 'validation'),
tests AS (SELECT * FROM scores WHERE stage = 'test'),
means AS (
    SELECT run_id, model_name, count(*) AS fold_count, avg(weighted_f1) AS weighted_f1,
        avg(pos_f1) AS pos_f1, avg(precision_pos) AS precision_pos, avg(recall_pos) AS recall_pos
    FROM (
        SELECT run_id, model_name, {CONFUSION_COUNTS}, {METRICS} FROM scores
        WHERE stage = 'cv' AND fold IS NOT NULL GROUP BY run_id, model_name, fold)
    GROUP BY ALL),
winners AS (
    SELECT DISTINCT ON (run_id) run_id, model_name, weighted_f1, model_count
    FROM (
        SELECT *, count(*) OVER (PARTITION BY run_id) AS model_count FROM means
        QUALIFY max(weighted_f1) OVER (PARTITION BY run_id) - weighted_f1 <= 1e-12)
    ORDER BY list_position(['logistic_regression', 'random_forest', 'gbt'], model_name),
        model_name)"""

_TUNED = f"""{_SCORES}, {build_curve_cte("validation", "run_id, model_name")},
tuned AS (
    SELECT run_id, model_name, count(sweep.threshold)::INT AS candidate_count,
        coalesce(first(sweep.threshold ORDER BY sweep.pos_f1 DESC, place), 0.5) AS threshold,
        coalesce(max(sweep.pos_f1), 0) AS pos_f1
    FROM (SELECT DISTINCT run_id, model_name FROM run_scores)
    LEFT JOIN sweep USING (run_id, model_name) GROUP BY ALL),
evaluated AS (
    SELECT run_id, model_name, evaluation, cut AS threshold, {CONFUSION_COUNTS}, {METRICS}
    FROM (
        SELECT run_id, model_name, label, evaluation,
            if(evaluation = 'tuned', threshold, 0.5) AS cut,
            coalesce(prob >= cut AND NOT isnan(prob), false)::INT AS predicted
        FROM tests JOIN tuned USING (run_id, model_name),
            unnest(['default', 'tuned']) e(evaluation))
    GROUP BY run_id, model_name, evaluation, cut)"""

EVALUATE_DEFAULT_THRESHOLD = f"""
WITH {_SCORES}
SELECT run_id, model_name, stage, {CONFUSION_COUNTS}, {METRICS}
FROM scores GROUP BY run_id, model_name, stage"""

CV_MEAN_SCORES = f"WITH {_SCORES} SELECT * FROM means"

BEST_MODEL = f"WITH {_SCORES} SELECT * FROM winners"

THRESHOLD_SWEEP = f"""
WITH {_TUNED}
SELECT run_id, model_name,
    (row_number() OVER (PARTITION BY run_id, model_name ORDER BY place) - 1)::INT AS candidate_no,
    threshold, tp, fp, fn, pos_f1
FROM sweep"""

BEST_THRESHOLD = f"WITH {_TUNED} SELECT * FROM tuned"

BEST_THRESHOLD_ALL_SCORES = f"""
WITH {_TUNED}
SELECT DISTINCT ON (run_id, model_name) run_id, model_name, m AS distinct_scores,
    curve.threshold, curve.pos_f1, tuned.pos_f1 AS thinned_pos_f1
FROM curve JOIN tuned USING (run_id, model_name) ORDER BY curve.pos_f1 DESC, place"""

THRESHOLD_FOR_RECALL = f"""
WITH {_TUNED}
SELECT DISTINCT ON (run_id, model_name, target_pct) run_id, model_name, target_pct, threshold,
    tp, fp, fn, tp / (tp + fp) AS precision_pos, tp / (tp + fn) AS recall_pos
FROM curve, unnest([70, 80, 90]) t(target_pct)
WHERE tp > 0 AND 100 * tp >= target_pct * (tp + fn) ORDER BY threshold DESC"""

EVALUATE_TUNED_THRESHOLD = f"WITH {_TUNED} SELECT * FROM evaluated"

TRAINING_REPORT = f"""
WITH {_TUNED},
at_default AS (SELECT * FROM evaluated WHERE evaluation = 'default'),
at_tuned AS (SELECT * FROM evaluated WHERE evaluation = 'tuned'),
classes AS (
    SELECT run_id, model_name,
        count(*) FILTER (label = 0) AS neg, count(*) FILTER (label = 1) AS pos
    FROM scores WHERE stage IN ('cv', 'test') GROUP BY ALL)
SELECT run_id, model_name, tuned.threshold, model_count::INT AS cv_models,
    winners.weighted_f1 AS cv_weighted_f1,
    coalesce(at_default.weighted_f1, 0) AS default_weighted_f1,
    coalesce(at_default.pos_f1, 0) AS default_pos_f1,
    coalesce(at_tuned.weighted_f1, 0) AS tuned_weighted_f1,
    coalesce(at_tuned.pos_f1, 0) AS tuned_pos_f1, neg, pos
FROM winners JOIN tuned USING (run_id, model_name) JOIN classes USING (run_id, model_name)
LEFT JOIN at_default USING (run_id, model_name) LEFT JOIN at_tuned USING (run_id, model_name)"""

RANKING_QUALITY = f"""
WITH {_SCORES},
ranked AS (
    SELECT run_id, model_name, label,
        sum(1 - label) OVER (PARTITION BY run_id, model_name ORDER BY prob)
            - sum(1 - label) OVER (PARTITION BY run_id, model_name, prob) / 2 AS beaten,
        avg(label) OVER (PARTITION BY run_id, model_name ORDER BY prob DESC) AS share_above
    FROM tests WHERE NOT isnan(prob))
SELECT run_id, model_name, count(*) FILTER (label = 1) AS pos, count(*) FILTER (label = 0) AS neg,
    sum(label * beaten) / nullif(pos * neg, 0) AS roc_auc,
    avg(share_above) FILTER (label = 1) AS average_precision
FROM ranked GROUP BY run_id, model_name"""

CALIBRATION_BINS = f"""
WITH {_SCORES}
SELECT run_id, model_name, least(floor(prob * 10), 9)::INT AS bin_no, count(*) AS row_count,
    sum(label)::BIGINT AS pos, avg(prob) AS mean_prob, avg(label) AS positive_rate
FROM tests WHERE prob BETWEEN 0 AND 1 AND NOT isnan(prob) GROUP BY ALL"""

SUBGROUP_METRICS = f"""
WITH {_SCORES}
SELECT run_id, model_name, feature, if(isfinite(v), v, NULL) AS feature_value, {CONFUSION_COUNTS}, {METRICS}
FROM (
    SELECT tests.*, unnest(['Sex', 'Age', 'Income']) AS feature, unnest([sex, age, income]) AS v
    FROM tests LEFT JOIN survey_responses USING (response_id))
GROUP BY run_id, model_name, feature, feature_value"""
