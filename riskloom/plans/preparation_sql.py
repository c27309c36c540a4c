"""DuckDB reference SQL for the ``preparation`` queries whose results do not depend on randomness."""

from riskloom.plans.inputs_sql import COLUMNS, RESPONSES_CTE, build_statistics_sql

CLASS_BALANCE_WEIGHTS = f"""
WITH {RESPONSES_CTE}
SELECT label, count(*) AS row_count, row_count / sum(count(*)) OVER () AS share,
    sum(count(*)) OVER () / (count(*) OVER () * row_count) AS weight
FROM usable GROUP BY label"""

SPLIT_COUNTS = f"""
WITH {RESPONSES_CTE},
quotas AS (
    SELECT count(*) AS n, count(*) FILTER (label = 0) AS negatives,
        n - (n + 4) // 5 AS train, (2 * negatives * train + n) // nullif(2 * n, 0) AS train_neg,
        train - (train + 4) // 5 AS fit,
        (2 * train_neg * fit + train) // nullif(2 * train, 0) AS fit_neg
    FROM usable)
SELECT role, neg, row_count - neg AS pos, row_count, pos / row_count AS positive_share
FROM (
    SELECT unnest(['test', 'validation', 'fit']) AS role,
        unnest([negatives - train_neg, train_neg - fit_neg, fit_neg]) AS neg,
        unnest([n - train, train - fit, fit]) AS row_count
    FROM quotas)
WHERE row_count > 0"""

SCALER_FIT = f"WITH {RESPONSES_CTE} {build_statistics_sql('usable', 'x')}"

FEATURE_CORRELATIONS = f"""
WITH {RESPONSES_CTE},
cells AS (
    SELECT response_id, unnest([label] || x) AS v, generate_subscripts([label] || x, 1) AS place
    FROM usable)
SELECT {COLUMNS}[a.place] AS column_a, {COLUMNS}[b.place] AS column_b, count(*) AS row_count,
    if(min(a.v) < max(a.v) AND min(b.v) < max(b.v), corr(a.v, b.v), NULL) AS correlation
FROM cells a JOIN cells b ON a.response_id = b.response_id AND a.place < b.place
GROUP BY a.place, b.place"""
