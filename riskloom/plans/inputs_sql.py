"""Shared DuckDB SQL fragments for CSV parsing, messages, model bundles and metrics."""

from riskloom.layout import HEALTH

COLUMNS = str(list(HEALTH.columns))
FEATURES = str(list(HEALTH.features))

# Expand the feature list `x` into one column per feature.
FEATURE_COLUMNS = ", ".join(
    f"x[{position}] AS {name.lower()}"
    for position, name in enumerate(HEALTH.features, start=1)
)

PREDICTION_COLUMNS = "prob AS prob_diabetes, predicted::DOUBLE AS predicted_diabetes"

POS_F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)"

METRICS = f"""
    coalesce(((tp + fn) * {POS_F1} + (tn + fp) * coalesce(2 * tn / nullif(2 * tn + fp + fn, 0), 0))
        / nullif(tp + fp + fn + tn, 0), 0) AS weighted_f1,
    {POS_F1} AS pos_f1,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision_pos,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall_pos"""

CONFUSION_COUNTS = """
    count(*) FILTER (label = 1 AND predicted = 1) AS tp,
    count(*) FILTER (label = 0 AND predicted = 1) AS fp,
    count(*) FILTER (label = 1 AND predicted = 0) AS fn,
    count(*) FILTER (label = 0 AND predicted = 0) AS tn"""

# Defines `cut` (all lines split into cells) and `records` (typed and validated data lines).
RECORDS_CTE = rf"""
cut AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
        lambda c: CASE WHEN c LIKE '"%'
            THEN replace(regexp_extract(c, '^"((?:[^"]|"")*)', 1), '""', '"')
                || regexp_replace(c, '^"(?:[^"]|"")*"?', '')
            ELSE c END) AS cells
    FROM survey_lines),
records AS (
    SELECT *,
        list_transform(cells, lambda c:
            regexp_replace(c, '^[\s\v\x{{85}}\pZ]+|[\s\v\x{{85}}\pZ]+$', '', 'g')) AS texts,
        list_transform(texts, lambda t: CASE
            WHEN regexp_full_match(t, '(?i)[-+]?((\d+\.?\d*|\.\d+)(e[-+]?\d+)?|nan|inf|infinity)')
            THEN try_cast(t AS DOUBLE) END) AS numbers,
        list_position(list_transform(numbers, lambda n: coalesce(isfinite(n), false)), false)
            AS bad,
        CASE WHEN len(cells) != {len(HEALTH.columns)} THEN 'width'
            WHEN bad IS NOT NULL THEN 'not_number'
            WHEN trunc(numbers[1]) NOT IN (0, 1) THEN 'label' END AS reason
    FROM cut WHERE line_no > 1 AND line != '')"""

# Defines `responses` (all rows, zero-filled) and `usable` (valid rows), with features in list `x`.
RESPONSES_CTE = f"""
responses AS (
    SELECT response_id, diabetes_binary, [{", ".join(HEALTH.features)}] AS answers,
        list_transform(answers, lambda v: if(isfinite(v), v, 0)) AS x
    FROM survey_responses),
usable AS (
    SELECT response_id, diabetes_binary::INT AS label, x FROM responses
    WHERE diabetes_binary IN (0, 1)
        AND len(list_filter(answers, lambda v: isfinite(v))) = len(x))"""

_UTF8_IN_HEX = "[0-7].|[CD].[89AB].|E.(?:[89AB].){2}|F[0-4](?:[89AB].){3}|.."

_PARSED_COLUMNS = f"""
    coalesce(try(decode(payload)), decode(unhex(array_to_string(list_transform(
        regexp_extract_all(hex(payload), '{_UTF8_IN_HEX}'),
        lambda h: if(len(h) = 2 AND h >= '80', 'EFBFBD', h)), '')))) AS body,
    CASE WHEN try(json_type(body)) = 'OBJECT' THEN body::JSON END AS doc"""


def _json_number_sql(key: str) -> str:
    return f"""CASE WHEN json_type(doc, '$.{key}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN (doc ->> '$.{key}')::DOUBLE END"""


# Defines `messages`: the input log with raw `numbers` and zero-filled features `x`.
MESSAGES_CTE = f"""
parsed AS MATERIALIZED (SELECT * EXCLUDE (payload), {_PARSED_COLUMNS} FROM health_messages),
decoded AS MATERIALIZED (
    SELECT message_id, site_id, sent_at, doc IS NOT NULL AS is_object,
        {_json_number_sql(HEALTH.label)} AS label, [{", ".join(map(_json_number_sql, HEALTH.features))}] AS numbers
    FROM parsed),
messages AS (
    SELECT *, sent_at::DATE AS sent_date,
        list_transform(numbers, lambda v: if(isfinite(v), v, 0)) AS x,
        (len(numbers) - len(list_filter(numbers, lambda v: isfinite(v))))::INT AS missing_count
    FROM decoded)"""

# Defines `routed`: the prediction log with message kind, predicted class and probability.
ROUTED_CTE = f"""
parsed AS MATERIALIZED (SELECT * EXCLUDE (payload), {_PARSED_COLUMNS} FROM prediction_messages),
routed AS (
    SELECT message_id, sent_at, body,
        coalesce(json_type(doc, '$.predicted_diabetes'), json_type(doc, '$.prediction')) AS given,
        trunc(if(json_exists(doc, '$.predicted_diabetes'),
            {_json_number_sql("predicted_diabetes")}, {_json_number_sql("prediction")})) AS predicted,
        {_json_number_sql("prob_diabetes")} AS prob,
        CASE WHEN doc IS NULL THEN 'raw'
            WHEN coalesce(given, 'NULL') = 'NULL' THEN 'no_prediction'
            WHEN isfinite(predicted)
                AND (isfinite(prob) OR coalesce(json_type(doc, '$.prob_diabetes'), 'NULL') = 'NULL')
                THEN 'prediction'
            ELSE 'raw' END AS kind
    FROM parsed)"""

PREDICTION_LINE_EXPR = """printf('prediction=%d (%s)', predicted::BIGINT,
    if(predicted = 1, 'DIABETES', 'NO_DIABETES')) || coalesce(printf(' | prob=%.4f', prob), '')"""

# Defines `bundles` (defaults applied; `places` holds indices into feature list `x`) and tree `nodes`.
BUNDLES_CTE = rf"""
bundles AS MATERIALIZED (
    SELECT *, regexp_extract_all(feature_names, '\S+') AS features,
        list_transform(features, lambda f: list_position({FEATURES}, f)) AS places,
        list_transform(features, lambda f, i: coalesce(scaler_mean[i], 0)) AS means,
        list_transform(features, lambda f, i: coalesce(nullif(scaler_scale[i], 0), 1)) AS scales,
        try_cast(try(info ->> '$.threshold') AS DOUBLE) AS stated,
        if(isfinite(stated), stated, 0.5) AS threshold
    FROM model_bundles),
nodes AS MATERIALIZED (
    SELECT bundle_name, tree_no, generate_subscripts(left_child, 1) - 1 AS node,
        unnest(left_child) AS low, unnest(right_child) AS high, unnest(split_feature) AS feature,
        unnest(split_value) AS split, unnest(leaf_value) AS leaf
    FROM model_trees)"""

SCALED_FEATURES_EXPR = (
    "list_transform(places, lambda p, i: (x[p] - means[i]) / scales[i])"
)


def build_scored_cte(table: str, bundle_pattern: str) -> str:
    """Build the ``leaves`` and ``scored`` CTEs, scoring ``table`` with each bundle whose name matches."""
    return f"""{BUNDLES_CTE},
    inputs AS MATERIALIZED (
        SELECT {table}.*, row_number() OVER () AS input, bundle_name, model_kind, threshold,
            {SCALED_FEATURES_EXPR} AS z,
            intercept + coalesce(list_sum(list_transform(coefficients, lambda c, i: c * z[i])), 0)
                AS base
        FROM {table}, bundles WHERE bundle_name SIMILAR TO '{bundle_pattern}'),
    leaves AS (
        WITH RECURSIVE walk AS (
            SELECT input, nodes.* FROM inputs JOIN nodes USING (bundle_name) WHERE node = 0
            UNION ALL
            SELECT input, nodes.* FROM (
                SELECT input, walk.bundle_name, tree_no,
                    if(z[feature + 1] <= split, low, high) AS node
                FROM walk JOIN inputs USING (input) WHERE low >= 0)
            JOIN nodes USING (bundle_name, tree_no, node))
        SELECT input, tree_no, leaf FROM walk WHERE low < 0),
    scored AS (
        SELECT inputs.*, base + coalesce(total, 0) AS margin,
            if(model_kind = 'random_forest', vote, 1 / (1 + exp(-margin))) AS prob,
            if(model_kind = 'linear_svm', margin > 0, prob >= threshold)::INT AS predicted
        FROM inputs LEFT JOIN (
            SELECT input, sum(leaf) AS total, avg(leaf) AS vote FROM leaves GROUP BY input)
        USING (input))"""


def build_curve_cte(scores_table: str, group_cols: str) -> str:
    """Build the ``curve`` (one threshold per distinct score) and ``sweep`` (up to 200 of them) CTEs."""
    return f"""
    curve AS (
        SELECT {group_cols}, prob AS threshold,
            row_number() OVER (PARTITION BY {group_cols} ORDER BY prob) - 1 AS place,
            count(*) OVER (PARTITION BY {group_cols}) AS m,
            (sum(pos) OVER downward)::BIGINT AS tp, (sum(neg) OVER downward)::BIGINT AS fp,
            (positives - tp)::BIGINT AS fn, {POS_F1} AS pos_f1
        FROM (
            SELECT {group_cols}, prob, sum(label) AS pos, sum(1 - label) AS neg,
                sum(sum(label)) OVER (PARTITION BY {group_cols}) AS positives
            FROM {scores_table} GROUP BY {group_cols}, prob)
        WHERE NOT isnan(prob)
        WINDOW downward AS (PARTITION BY {group_cols} ORDER BY prob DESC)),
    sweep AS (
        SELECT * FROM curve
        WHERE m <= 200
            OR list_contains(list_transform(range(200), lambda i: i * (m - 1) // 199), place))"""


def build_statistics_sql(table: str, list_col: str) -> str:
    """Build a query for per-feature count, mean and scale over the finite values in ``list_col``."""
    return f"""
    SELECT {FEATURES}[place] AS feature, (place - 1)::INT AS feature_no, count(*) AS row_count,
        avg(v) AS mean, if(min(v) = max(v), 1, stddev_pop(v)) AS scale
    FROM (SELECT unnest({list_col}) AS v, generate_subscripts({list_col}, 1) AS place FROM {table})
    WHERE isfinite(v) GROUP BY place"""
