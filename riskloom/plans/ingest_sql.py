"""DuckDB reference SQL for the ``ingest`` queries."""

from riskloom.plans.inputs_sql import (
    COLUMNS,
    FEATURE_COLUMNS,
    RECORDS_CTE,
    RESPONSES_CTE,
)

CSV_SCAN_RAW = f"WITH {RECORDS_CTE} SELECT line_id, len(cells)::INT AS cell_count, cells FROM records"

CSV_LOAD_LABELED = f"""
WITH {RECORDS_CTE}
SELECT line_id, trunc(numbers[1])::BIGINT AS label, {FEATURE_COLUMNS}
FROM (SELECT *, numbers[2:] AS x FROM records WHERE reason IS NULL)"""

CSV_REJECT_ROWS = f"""
WITH {RECORDS_CTE}
SELECT line_id, file_id, line_no, reason,
    {COLUMNS}[CASE reason WHEN 'not_number' THEN bad WHEN 'label' THEN 1 END] AS column_name, line
FROM records WHERE reason IS NOT NULL"""

CSV_FILE_VERDICTS = f"""
WITH {RECORDS_CTE}
SELECT cut.file_id,
    max(if(cut.line_no = 1 AND cut.line != '', len(cut.cells), 0))::INT AS header_cells,
    count(records.line) AS data_lines, count(reason) AS invalid_lines,
    min(cut.line_no) FILTER (reason IS NOT NULL) AS first_bad_line_no,
    CASE WHEN header_cells < 2 THEN 'narrow_header' WHEN data_lines = 0 THEN 'no_rows'
        WHEN invalid_lines > 0 THEN 'bad_rows' ELSE 'ok' END AS verdict
FROM cut LEFT JOIN records USING (line_id) GROUP BY cut.file_id"""

CSV_HEADER_CHECK = f"""
WITH {RECORDS_CTE},
headers AS (
    SELECT file_id,
        coalesce(arg_min(if(line = '', [], cells), line_id) FILTER (line_no = 1), []) AS cells
    FROM cut GROUP BY file_id)
SELECT file_id,
    list_filter({COLUMNS}, lambda n: NOT list_contains(cells, n)) AS missing,
    list_filter(cells, lambda c, i: c NOT IN {COLUMNS} OR list_position(cells, c) != i) AS extra,
    list_filter({COLUMNS}, lambda n, i: list_position(cells, n) != i) AS misplaced,
    cells = {COLUMNS} AS header_ok
FROM headers"""

CSV_CELL_TYPES = f"""
WITH {RECORDS_CTE}
SELECT {COLUMNS}[i] AS column_name,
    count(*) FILTER (isfinite(numbers[i])) AS number_cells,
    count(*) FILTER (NOT isfinite(numbers[i])) AS non_finite_cells,
    count(*) FILTER (texts[i] = '') AS empty_cells,
    count(*) FILTER (texts[i] != '' AND numbers[i] IS NULL) AS text_cells,
    count(*) FILTER (len(cells) < i) AS missing_cells
FROM range(1, 23) AS places(i) LEFT JOIN records ON true GROUP BY i"""

CSV_EXPORT_RESPONSES = f"""
WITH {RESPONSES_CTE} SELECT label::DOUBLE AS diabetes_binary, {FEATURE_COLUMNS} FROM usable"""

SPLIT_SURVEY_FILES = f"""
WITH {RECORDS_CTE},
classes AS (SELECT cells[1] AS label_text, count(*) AS size FROM records GROUP BY ALL),
shares AS (
    SELECT *, sum(size) OVER () AS n, n - (n + 4) // 5 AS places, size * places // n AS whole
    FROM classes WHERE size > 1),
quotas AS (
    SELECT label_text, size,
        whole + (row_number() OVER (ORDER BY size * places % n DESC, label_text)
            <= places - sum(whole) OVER ())::INT AS kept
    FROM shares)
SELECT side, label_text, size::BIGINT AS row_count FROM (
    SELECT 'rejected' AS side, label_text, size FROM classes WHERE size = 1
    UNION ALL SELECT 'offline', label_text, kept FROM quotas
    UNION ALL SELECT 'online', label_text, size - kept FROM quotas)
WHERE size > 0"""

_PUBLISHED = f"""{RECORDS_CTE},
published AS (
    SELECT line_id, list_resize(numbers, 22) AS numbers,
        list_transform(range(1, 23),
            lambda i: if(records.numbers[i] IS NULL, texts[i], NULL)) AS texts
    FROM records WHERE len(cells) <= 22)"""

PUBLISH_SURVEY_RECORDS = f"""
WITH {_PUBLISHED} SELECT line_id, 22 AS key_count, numbers, texts FROM published"""

PUBLISH_FIRST_RECORDS = f"""
WITH {_PUBLISHED}
SELECT line_id, (row_number() OVER (ORDER BY line_id))::INT AS record_no, numbers, texts
FROM published QUALIFY record_no <= 200"""
